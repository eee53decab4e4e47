"""The app log feed.

A log is ``{common, page | start, err?, displays?, actions?, ts}``.  Objects
are read as ``MAP<STRING,STRING>`` and arrays as arrays of maps, so fields the
jobs do not name still pass through and new app versions need no schema
change.  Only ``common.mid``, ``common.is_new`` and ``ts`` drive any logic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from emporia.functions.json import parse_object
from emporia.functions.numbers import int_value
from emporia.sources.changes import distinct_messages

_S = StringType()
_OBJ = MapType(_S, _S)
LOG_SCHEMA = StructType([
    StructField("common", _OBJ),
    StructField("page", _OBJ),
    StructField("start", _OBJ),
    StructField("err", _OBJ),
    StructField("displays", ArrayType(_OBJ)),
    StructField("actions", ArrayType(_OBJ)),
    StructField("ts", _S),
])
LOG_PARTS = ["common", "page", "start", "err", "displays", "actions"]


def parse_logs(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``seq, common, page, start, err, displays, actions, ts`` for JSON-object logs."""
    keep = list(keep)
    df = parse_object(raw.select("seq", "value", *keep), "value", LOG_SCHEMA, "l")
    return df.where(F.col("l").isNotNull()).select(
        "seq", *[F.col(f"l.{p}").alias(p) for p in LOG_PARTS],
        int_value(F.col("l.ts"), "bigint").alias("ts"), *keep)


def parse_log_ts(raw: DataFrame) -> DataFrame:
    """``seq, ts, kafka_ts`` for JSON-object logs; ``ts`` NULL unless an integer."""
    df = parse_object(raw.select("seq", "value", "kafka_ts"), "value",
                      StructType([StructField("ts", _S)]), "l")
    return df.where(F.col("l").isNotNull()).select(
        "seq", int_value(F.col("l.ts"), "bigint").alias("ts"), "kafka_ts")


def is_clean(logs: DataFrame):
    return ((F.col("page").isNotNull() | F.col("start").isNotNull())
            & F.col("common").getItem("mid").isNotNull() & F.col("ts").isNotNull())


def arrived_logs(raw: DataFrame) -> DataFrame:
    """Logs that have a page or start object, a device and a time, replays included."""
    logs = parse_logs(raw)
    return logs.where(is_clean(logs))


def clean_logs(raw: DataFrame, message: str | None = None) -> DataFrame:
    """Replay-free logs that have a page or start object, a device and a time.

    Identical texts count once, at their first ``seq``.  With ``message``, a
    column of that name holds the log's text.
    """
    texts = distinct_messages(raw)
    logs = parse_logs(texts.withColumn(message, F.col("value")), [message]) if message else parse_logs(texts)
    return logs.where(is_clean(logs))
