"""Stream-processing demo jobs over sensor readings and lines of words:
word counts, per-sensor running sums, tumbling-window reductions, branch
splits, value-directed partitioning and per-task set-up."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.running import running_totals
from emporia.operators.tasks import map_with_lifecycle
from emporia.operators.windows import window_reduce_all, window_sums
from emporia.session import ship_by_value
from emporia.sources.feeds import read_feed
from emporia.sources.text import readings, tokens

WINDOW_MS = 10_000
AGGREGATE_SEED = 10
PARTITIONS = 3


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(read_feed(spark, root, "sensor_feed"))


def word_occurrences(lines: DataFrame) -> DataFrame:
    return lines.select("seq", F.posexplode(tokens(F.col("line"))).alias("pos", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines).groupBy("word").agg(F.count("*").alias("cnt"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token, split on single spaces, case-sensitive."""
    return word_counts(read_feed(spark, root, "word_lines"))


def running_word_counts(lines: DataFrame) -> DataFrame:
    occ = word_occurrences(lines)
    out = running_totals(occ, ["word"], ["seq", "pos"])
    return out.select("seq", F.col("pos").cast("int"), "word", "running_count")


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """For every token occurrence, the count of that token so far."""
    return running_word_counts(read_feed(spark, root, "word_lines"))


def sensor_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from delimited lines; malformed lines counted and set aside."""
    return _readings(spark, root)


def sensor_running_sums(rows: DataFrame) -> DataFrame:
    out = running_totals(rows, ["id"], ["seq"], value="vc", first=["ts"])
    return out.select("seq", "id", F.col("first_ts").alias("ts"), F.col("running_sum").cast("bigint").alias("vc_sum"))


def sensor_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor cumulative sum, emitted for every reading."""
    return sensor_running_sums(_readings(spark, root))


def sensor_window_reduce(spark: SparkSession, root: str, width_ms: int = WINDOW_MS) -> DataFrame:
    """Per sensor and tumbling window: sum and count of readings."""
    w = window_sums(_readings(spark, root), "id", "ts", "vc", width_ms)
    return w.select("id", "window_start", "window_end", F.col("total").alias("vc_sum"), F.col("n").alias("readings"))


def sensor_window_aggregate(spark: SparkSession, root: str, width_ms: int = WINDOW_MS,
                            seed: int = AGGREGATE_SEED) -> DataFrame:
    """Per sensor and window: the seed plus the sum of readings, as text."""
    w = window_sums(_readings(spark, root), "id", "ts", "vc", width_ms)
    return w.select("id", "window_start", "window_end",
                    (F.lit(seed).cast("bigint") + F.col("total")).cast("string").alias("result"))


def _sum_all(values):
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))


def sensor_window_process(spark: SparkSession, root: str, width_ms: int = WINDOW_MS) -> DataFrame:
    """Each sensor window handed whole to a function that sums it."""
    w = window_reduce_all(_readings(spark, root), "id", "ts", width_ms, "vc", _sum_all)
    return w.select("id", "window_start", "window_end", F.col("result").alias("vc_total"),
                    F.col("rows").alias("readings"))


def sensor_id_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return _readings(spark, root).select("seq", "id")


def parity_branches(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Even and odd branches by ``vc % 2`` (remainder takes the sign of
    ``vc``); a negative odd value (remainder -1) is in neither."""
    rem = F.col("vc") % 2
    even = rows.where(rem == 0).select("seq", "vc", F.lit("even").alias("branch"))
    odd = rows.where(rem == 1).select("seq", "vc", F.lit("odd").alias("branch"))
    return even, odd


def sensor_parity_split(spark: SparkSession, root: str) -> DataFrame:
    """Readings split into an even and an odd branch by value."""
    even, odd = parity_branches(_readings(spark, root))
    return even.unionByName(odd)


def partition_by_value(rows: DataFrame, n: int = PARTITIONS) -> DataFrame:
    """Rows placed in partition ``vc mod n`` (non-negative) of ``n``."""
    pid = F.pmod(F.col("vc"), F.lit(n)).cast("int")
    return rows.withColumn("partition_id", pid).repartitionById(n, F.col("partition_id"))


def sensor_partition_by_vc(spark: SparkSession, root: str, n: int = PARTITIONS) -> DataFrame:
    """Each reading in the partition given by its value modulo ``n``."""
    return partition_by_value(_readings(spark, root), n).select("seq", "vc", "partition_id")


def _identity(resource, batch: pd.DataFrame) -> pd.DataFrame:
    return batch


def map_with_setup(spark: SparkSession, root: str) -> DataFrame:
    """Readings passed through a function with per-task set-up and tear-down."""
    return map_with_lifecycle(_readings(spark, root), setup=dict, fn=_identity, teardown=lambda r: r.clear())


ship_by_value(__name__)
