"""Message feeds as DataFrames.

A feed ("topic") is a table of ``(seq, kafka_partition, kafka_ts, value)``:
``seq`` is arrival order and ``value`` is the message text.  In deployment the
feed comes from Kafka; landed copies are Parquet.  Both batch and streaming
readers return the same columns, so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from emporia.functions.json import computed_once

FEED_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_ts", TimestampType()),
    StructField("value", StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed message feed."""
    return read_table(spark, root, name)


def read_feed_stream(spark: SparkSession, path: str, schema: StructType = FEED_SCHEMA,
                     files_per_trigger: int | None = None) -> DataFrame:
    """A landed feed folder read as a stream, oldest files first.

    ``files_per_trigger`` bounds each micro-batch so state and shuffle sizes
    stay fixed however large the backlog is.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, stream: bool = True,
                    offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic from the earliest offset, as feed columns.

    A NULL payload becomes empty text.  ``seq`` orders messages within a
    partition (offset) and across partitions by broker time, which is all the
    jobs need: each key's messages share one partition.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if stream and offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"),
    )


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as ``(line)`` rows, as a batch or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def parse_fact_topic(feed: DataFrame, schema: StructType | str) -> DataFrame:
    """Rows of an upstream fact topic read by field name.

    Fields absent from a message are NULL; tombstones (NULL values, as an
    upsert topic emits for deletes) are dropped.
    """
    parsed = computed_once(feed.where(F.col("value").isNotNull()), F.from_json("value", schema, {"mode": "PERMISSIVE"}), "__f")
    return parsed.where(F.col("__f").isNotNull()).select("__f.*")
