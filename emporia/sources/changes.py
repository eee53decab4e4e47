"""The business-database change feed.

Each message is a JSON object ``{database, table, type, ts, xid, commit, data,
old}``: ``data`` is the row image after the change (before, for deletes) and
``old`` holds the prior values of the columns an update changed.  Row images
are kept as ``MAP<STRING,STRING>`` of each value's JSON text, so tables with
any columns share one typed change table.  Amounts read as written: 20.00 stays
20.00.

The feed is at-least-once: a replayed message repeats the same text under a
later ``seq``.  ``distinct_messages`` collapses replays by exact text before
parsing; only ``(value, seq)`` crosses the shuffle and map-side partial
aggregation absorbs heavily repeated texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from emporia.functions.json import DECIMAL_MARK, exact_decimals, is_object, parse_object, text_reason, unmarked_decimals
from emporia.functions.numbers import int_value

_S = StringType()
CHANGE_SCHEMA = StructType([
    StructField("database", _S),
    StructField("table", _S),
    StructField("type", _S),
    StructField("ts", _S),
    StructField("data", MapType(_S, _S)),
    StructField("old", MapType(_S, _S)),
])

#: A row image with an array or object among its values (or a bracket in a text, which does no harm).
_NESTED = r'"(?:data|old)"\s*:\s*\{[^\[\]{}]*+[\[{]'

CHANGE_COLUMNS = ["seq", "database", "table", "type", "ts", "data", "old", "event_time"]


def of_tables(raw: DataFrame, tables: DataFrame) -> DataFrame:
    """Messages whose source table is among ``tables(source_table)``."""
    named = raw.withColumn("__table", F.get_json_object("value", "$.table"))
    wanted = tables.select(F.col("source_table").alias("__table")).distinct()
    return named.join(wanted, "__table", "left_semi").drop("__table")


def distinct_messages(raw: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """One row ``(seq, value)`` per distinct non-NULL message text, at its first ``seq``.

    With ``tables``, messages of other tables are skipped before the shuffle;
    identical texts name the same table, so this does not change the result.
    """
    df = raw.select("seq", "value").where(F.col("value").isNotNull())
    if tables is not None:
        df = df.where(F.get_json_object("value", "$.table").isin(list(tables)))
    return df.groupBy("value").agg(F.min("seq").alias("seq"))


def parse_changes(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed change rows for the messages that are JSON objects.

    ``ts`` is BIGINT when the message's ``ts`` is an integer, else NULL;
    ``event_time`` is that many milliseconds after the epoch.  ``data`` and
    ``old`` are NULL when absent or not objects.  Columns in ``keep`` (such as
    ``kafka_ts``) are carried along.
    """
    keep = list(keep)
    text = F.col("value")
    nested = F.coalesce(text.rlike(_NESTED), F.lit(False))
    text = F.when(nested, exact_decimals(text, DECIMAL_MARK)).otherwise(exact_decimals(text))
    df = parse_object(raw.select("seq", text.alias("value"), nested.alias("nested"), *keep), "value", CHANGE_SCHEMA, "c")
    ts = int_value(F.col("c.ts"), "bigint")

    def image(field: str) -> Column:
        return F.when(F.col("nested"), unmarked_decimals(F.col(field))).otherwise(F.col(field))

    return df.where(F.col("c").isNotNull()).select(
        "seq",
        F.col("c.database").alias("database"),
        F.col("c.table").alias("table"),
        F.col("c.type").alias("type"),
        ts.alias("ts"),
        image("c.data").alias("data"),
        image("c.old").alias("old"),
        F.timestamp_millis(ts).alias("event_time"),
        *keep,
    )


def observe_unparseable(raw: DataFrame, name: str = "unparseable_messages") -> DataFrame:
    """Pass ``raw`` through, counting messages that are not JSON objects.

    The count is published as the named observation ``name`` (batch) or in the
    streaming query's progress.
    """
    return raw.observe(name, F.count_if(~is_object(F.col("value"))).alias("unparseable"))


def shop_changes(raw: DataFrame, database: str, tables: Iterable[str] | None = None,
                 keep: Iterable[str] = ()) -> DataFrame:
    """Replay-free, parsed changes of ``database`` (optionally only ``tables``)."""
    tables = list(tables) if tables is not None else None
    parsed = parse_changes(distinct_messages(raw, tables), keep)
    parsed = parsed.where(F.col("database") == F.lit(database))
    if tables is not None:
        parsed = parsed.where(F.col("table").isin(tables))
    return parsed


def inserts(changes: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Inserts into ``table`` with the named ``data`` keys as text columns."""
    return (changes.where((F.col("table") == table) & (F.col("type") == "insert"))
            .select("seq", "ts", *[F.col("data").getItem(c).alias(c) for c in columns]))


def transitions(changes: DataFrame, table: str, column: str, to: str, source: str | None = None) -> DataFrame:
    """Updates of ``table`` where ``column`` changed to ``to``.

    Without ``source`` any non-NULL prior value counts; with it, the prior
    value must equal ``source`` exactly.
    """
    before = F.col("old").getItem(column)
    moved = before == F.lit(source) if source is not None else before.isNotNull()
    return changes.where((F.col("table") == table) & (F.col("type") == "update") & moved
                         & (F.col("data").getItem(column) == F.lit(to)))


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for JSON objects) to a feed with ``value``."""
    return df.withColumn("reason", text_reason(F.col("value"), is_object(F.col("value"))))
