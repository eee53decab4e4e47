"""Rule change feeds.

Dimension rules (``source_table -> sink_table, sink_family, sink_columns,
sink_row_key``) and fact routing rules (``source_table, source_type ->
sink_table, sink_columns``) live in a configuration database whose changes
arrive as ``{before, after, source, op, ts_ms}``: op ``r`` (snapshot), ``c``,
``u`` or ``d``.  The rule a change carries is ``after``, or ``before`` for a
delete.  Rule feeds are configuration-sized, which is what lets jobs
broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from emporia.functions.json import parse_object
from emporia.functions.numbers import int_value

_S = StringType()
RULE_CHANGE_SCHEMA = StructType([
    StructField("before", MapType(_S, _S)),
    StructField("after", MapType(_S, _S)),
    StructField("op", _S),
    StructField("ts_ms", _S),
])
DIM_RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]
FACT_RULE_FIELDS = ["source_table", "source_type", "sink_table", "sink_columns"]


def parse_rule_changes(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``seq, op, ts_ms, before, after`` plus the carried rule's ``fields``."""
    df = parse_object(raw.select("seq", "value"), "value", RULE_CHANGE_SCHEMA, "r")
    df = df.where(F.col("r").isNotNull()).select(
        "seq", F.col("r.op").alias("op"), int_value(F.col("r.ts_ms"), "bigint").alias("ts_ms"),
        F.col("r.before").alias("before"), F.col("r.after").alias("after"))
    rule = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return df.select("*", *[rule.getItem(f).alias(f) for f in fields])


def current_rules(changes: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Rules in force after the whole feed: per key the latest change by
    ``(ts_ms, seq)`` decides, and a delete removes the rule."""
    keys = list(keys)
    rest = [f for f in fields if f not in keys] + ["op", "ts_ms"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct("ts_ms", "seq")).alias("r"))
    return latest.where(F.col("r.op") != "d").select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def rule_versions(changes: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per rule key, every version in ``(ts_ms, seq)`` order as one array.

    Used to find the rule in force at any event time with array functions
    after a broadcast join, instead of a range join per change.
    """
    keys = list(keys)
    version = F.struct(F.col("ts_ms"), F.col("seq"), F.col("op"),
                       *[F.col(f) for f in fields if f not in keys])
    return (changes.where(F.col("ts_ms").isNotNull())
            .groupBy(*keys).agg(F.sort_array(F.collect_list(version)).alias("versions")))


def rule_at(versions: str, ts: str):
    """The latest version with ``ts_ms <= ts`` (NULL if none)."""
    return F.try_element_at(F.filter(F.col(versions), lambda v: v.getField("ts_ms") <= F.col(ts)), F.lit(-1))


def keep_columns(data, columns):
    """``data`` pruned to keys that equal an item of comma list ``columns``
    exactly (no trimming, case-sensitive)."""
    return F.map_filter(data, lambda k, v: F.array_contains(F.split(columns, ",", -1), k))
