"""Topic writers: append, fan-out by a topic column, and upsert by key.

Rows become JSON text with ``to_json`` (NULL fields kept, so consumers see
every column).  Each writer works on a batch DataFrame and, through
``foreachBatch`` or ``writeStream``, on a stream; files stand in for Kafka
where no broker is configured.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporia.session import run_dir
from emporia.sources.feeds import parse_fact_topic

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    cols = list(columns or df.columns)
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def topic_records(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """``(key, value)`` JSON text, as a Kafka sink expects."""
    k = json_value(df, key) if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), json_value(df).alias("value"))


def write_topic(df: DataFrame, path: str | None = None, servers: str | None = None, topic: str | None = None,
                mode: str = "append") -> None:
    """Append ``df`` as JSON messages to a Kafka topic or a topic folder."""
    records = topic_records(df)
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        records.write.mode(mode).parquet(path)


def fan_out(df: DataFrame, topic_col: str = "sink_table", payload: str = "data", key: str | None = None) -> DataFrame:
    """``(topic, key, value)``: each row's ``payload`` as JSON, addressed to the
    topic named in ``topic_col``; the topic field itself is not in the message.
    A text is taken for a message that is JSON already."""
    name = F.col(key).cast("string") if key else F.lit(None).cast("string")
    is_text = isinstance(df.schema[payload].dataType, StringType)
    value = F.col(payload) if is_text else F.to_json(F.col(payload), JSON_OPTIONS)
    return df.select(F.col(topic_col).alias("topic"), name.alias("key"), value.alias("value"))


def write_fan_out(df: DataFrame, path: str | None = None, servers: str | None = None,
                  topic_col: str = "sink_table", payload: str = "data", key: str | None = None) -> None:
    """Write each row to its own topic: Kafka's ``topic`` column, or one folder per topic."""
    records = fan_out(df, topic_col, payload, key)
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        records.write.mode("append").partitionBy("topic").parquet(path)


def read_fan_out(spark: SparkSession, path: str, payload: str | None = None) -> DataFrame:
    """``(topic, key, value)`` of all topic folders below ``path``, or ``data`` for ``value``: the message read as type ``payload``."""
    records = spark.read.schema("key string, value string, topic string").parquet(path)
    return records.select("topic", "key", F.from_json("value", payload).alias("data")) if payload else records


def upsert_records(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """``(key, value, <order>)`` upsert messages: ``value`` NULL deletes the key."""
    return df.select(json_value(df, key).alias("key"), json_value(df).alias("value"), F.col(order))


def compact(records: DataFrame, order: str = "seq") -> DataFrame:
    """The table an upsert topic describes: last value per key wins and a
    NULL value removes the key (map-side combined ``max_by``)."""
    latest = records.groupBy("key").agg(F.max_by("value", F.col(order)).alias("value"),
                                        F.max(order).alias(order))
    return latest.where(F.col("value").isNotNull())


def written_to(topic: str, key: Sequence[str] = (), order: str = "ts") -> Callable:
    """Let a job write its rows to ``topic`` and return them as the topic's consumers read them.

    With ``key``, rows are upserts: of those that share a key, the one with the
    highest ``order`` holds.  Every run writes a folder of its own, so a run
    that is repeated adds nothing to an earlier one.  The rows before they are
    written are those of the job's ``__wrapped__``.
    """
    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, root: str, *args, **options) -> DataFrame:
            rows, folder = job(spark, root, *args, **options), run_dir(spark, topic)
            if key:
                upsert_records(rows, key, order).write.parquet(folder)
                messages = compact(spark.read.parquet(folder), order)
            else:
                write_topic(rows, folder)
                messages = spark.read.parquet(folder)
            return parse_fact_topic(messages.select("value"), rows.schema)

        return run

    return decorate
