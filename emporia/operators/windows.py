"""Tumbling event-time windows over epoch-millisecond times.

Windows are aligned to the epoch and ``width_ms`` wide; a row belongs to
``[start, start + width)``.  Reductions are ordinary aggregates, so Spark
combines them map-side; only the whole-window variant hands a group to
Python, which the caller asks for explicitly.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.session import ship_by_value


def window_start_ms(ts_ms: Column, width_ms: int) -> Column:
    return ts_ms - F.pmod(ts_ms, F.lit(width_ms))


def with_window(df: DataFrame, ts: str, width_ms: int) -> DataFrame:
    start = window_start_ms(F.col(ts), width_ms)
    return df.withColumn("__ws", start).withColumn("window_start", F.timestamp_millis(start)).withColumn(
        "window_end", F.timestamp_millis(start + F.lit(width_ms)))


def window_sums(df: DataFrame, key: str, ts: str, value: str, width_ms: int) -> DataFrame:
    """Per key and window: ``sum`` (BIGINT) and ``count`` of ``value``."""
    w = with_window(df, ts, width_ms)
    return w.groupBy(key, "window_start", "window_end").agg(
        F.sum(F.col(value).cast("bigint")).alias("total"), F.count("*").alias("n"))


def window_reduce_all(df: DataFrame, key: str, ts: str, width_ms: int, column: str,
                      fn: Callable[[Column], Column]) -> DataFrame:
    """Hand each key's window to ``fn`` as one array of ``column`` values.

    ``fn`` maps the array column to a result column (e.g. an ``aggregate``
    higher-order function) and runs inside the JVM.  A window's rows are
    bounded by its width in time, so the array is too.
    """
    w = with_window(df, ts, width_ms)
    grouped = w.groupBy(key, "window_start", "window_end").agg(F.collect_list(column).alias("__rows"))
    return grouped.select(key, "window_start", "window_end", fn(F.col("__rows")).alias("result"),
                          F.size("__rows").cast("bigint").alias("rows"))


def window_apply(df: DataFrame, key: str, ts: str, width_ms: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Hand all rows of each key's window to ``fn`` at once (pandas in, pandas out).

    ``fn`` receives the group's rows with ``key``, ``window_start``,
    ``window_end`` and the original columns.
    """
    w = with_window(df, ts, width_ms).drop("__ws")
    return w.groupBy(key, "window_start", "window_end").applyInPandas(fn, schema)


ship_by_value(__name__)
