"""Spark session helpers.

Jobs never create their own session; they take the caller's.  ``build_session``
is a convenience for command-line runs and tests with settings that suit the
jobs: adaptive execution (runtime re-planning, skew-join splitting and
broadcast conversion from measured sizes), UTC session time and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "emporia", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.config("spark.ui.showConsoleProgress", "false").getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Jobs that must write state - streaming progress, replay-safe tables - put
    it there, because every executor can reach it and it outlives executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        # Everything runs in this process, so a folder of this machine is shared.
        path = tempfile.mkdtemp(prefix="emporia-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, by: str | None = None) -> DataFrame:
    """Compute ``df`` once and share it between the branches of one job.

    Jobs that join several slices of the same parsed feed would otherwise
    re-scan and re-parse the feed per slice.  The rows are written to the
    cluster's shared folder, where they survive the loss of executors, and every
    branch reads the columns it needs.  With ``by``, rows are laid out by that
    column, and a branch that asks for one value reads no other rows.
    """
    path = run_dir(df.sparkSession, "shared-rows")
    df.write.parquet(path, partitionBy=[by] if by else None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value.

    Functions that run in Python workers (grouped-map and stateful pandas
    functions) are otherwise pickled by reference, which requires this
    package to be installed on every executor.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
