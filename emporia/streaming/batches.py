"""Replay-safe micro-batch writes.

Spark's Kafka sink and ``foreachBatch`` deliver at least once: after a
failure the last uncommitted batch runs again.  ``batch_writer`` writes each
batch to its own ``batch_id=<n>`` folder in overwrite mode, so a retried or
replayed batch replaces its earlier output instead of adding to it, and a
reader of the folder sees every row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def batch_writer(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function landing ``transform(batch)`` under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, root, batch_id)
    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything landed under ``root``, without the ``batch_id`` column."""
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(f"{root.rstrip('/')}/batch_id=*").drop("batch_id")


def start(df: DataFrame, checkpoint: str, writer: Callable[[DataFrame, int], None] | None = None,
          sink_path: str | None = None, available_now: bool = True, interval: str = "5 seconds",
          name: str | None = None):
    """Start ``df`` with progress saved in ``checkpoint``.

    With ``writer`` the stream goes through ``foreachBatch``, in update mode; otherwise to the
    exactly-once Parquet file sink at ``sink_path``.  ``available_now`` drains
    what is there and stops; otherwise the query triggers every ``interval``.
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode("update" if writer else "append")
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    if writer is not None:
        return w.foreachBatch(writer).start()
    return w.format("parquet").option("path", sink_path).start()
