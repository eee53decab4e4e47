"""New-visitor flag repair.

Apps claim ``is_new = "1"`` on a device's first visit, but reinstalls and
scripts claim it again later.  A device's first day is fixed by its first
clean log (in arrival order): that log's own day if it claims ``"1"``,
otherwise the day before.  A later ``"1"`` on any other day becomes ``"0"``;
other values pass unchanged.

The batch form finds each device's first log with a ``min_by`` aggregate
(combined map-side, so a device sending a third of all logs costs no more
than any other) and joins it back on the device; adaptive execution splits a
skewed device partition in that join.  The streaming form keeps the first day
per device in checkpointed state (see ``emporia.streaming.traffic``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, prev_day


def first_days(logs: DataFrame, zone: str) -> DataFrame:
    """``(mid, first_day)`` from each device's first log by ``seq``."""
    first = logs.groupBy("mid").agg(F.min_by(
        F.struct(F.col("is_new_raw").alias("is_new"), local_date(F.col("ts"), zone).alias("day"),
                 prev_day(F.col("ts"), zone).alias("prev")), F.col("seq")).alias("f"))
    return first.select("mid", F.when(F.col("f.is_new") == "1", F.col("f.day"))
                        .otherwise(F.col("f.prev")).alias("first_day"))


def repaired_flag(is_new: Column, day: Column, first_day: Column) -> Column:
    return F.when((is_new == "1") & (day != first_day), F.lit("0")).otherwise(is_new)


def repair_visitor_flag(logs: DataFrame, zone: str, arrivals: DataFrame) -> DataFrame:
    """Add ``is_new`` (repaired) to logs carrying ``seq, mid, ts, is_new_raw``; ``arrivals`` give the first days."""
    joined = logs.join(first_days(arrivals, zone), "mid", "left")
    return joined.withColumn(
        "is_new", repaired_flag(F.col("is_new_raw"), local_date(F.col("ts"), zone), F.col("first_day"))
    ).drop("first_day")
