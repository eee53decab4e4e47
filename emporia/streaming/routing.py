"""Live routing of simple facts, corrected when a rule arrives late.

Changes and rules are two streams without a mutual order, yet a change belongs
to the topic that the rule in force at its own time names.  Both streams
therefore land what they read before they look at the other's: a change is
routed by the rules known so far, and a rule routes again the landed changes
that it concerns.  Routed again, a change is written under its key with a higher
revision, and a message without a value takes it out of the topics where it no
longer belongs.  Reading a topic keeps the highest revision of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.json import text_map, typed_object, value_types
from emporia.plans.routing import with_rule
from emporia.sources.changes import parse_changes
from emporia.sources.rules import FACT_RULE_FIELDS, keep_columns, parse_rule_changes
from emporia.streaming.batches import batch_path, read_batches, write_batch
from emporia.streaming.dedup import first_copies

RULE_FEED = "seq long, value string"
CHANGES = "seq long, type string, ts long, data map<string,string>, types map<string,string>, table string"
MESSAGES = "key string, value string, revision long, topic string"


def typed_changes(feed: DataFrame) -> DataFrame:
    """Replay-free changes of a streaming feed with the JSON type of each value in ``types``."""
    texts = first_copies(feed).withColumn("text", F.col("value"))
    return parse_changes(texts, ["text"]).select("seq", "type", "ts", "data", value_types(F.col("text"), "data").alias("types"), "table")


class FactTopics:
    """Routed facts below one folder: ``rules/``, ``changes/`` and ``topics/``.

    ``write_changes`` and ``write_rules`` are writers for two streams that may
    run at the same time.  A batch that is written again replaces itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # An empty first batch each: reading before anything has come is no error.
        write_batch(spark.createDataFrame([], RULE_FEED), f"{self.root}/rules", -1)
        self._land(spark.createDataFrame([], CHANGES), "changes", -1, "table")
        self._land(spark.createDataFrame([], MESSAGES), "topics/cause=start", -1, "topic")

    def _land(self, rows: DataFrame, folder: str, batch_id: int, by: str) -> str:
        path = batch_path(f"{self.root}/{folder}", batch_id)
        rows.write.mode("overwrite").partitionBy(by).parquet(path)
        return path

    def _rules(self) -> tuple[DataFrame, int]:
        """All rule changes so far, and the revision that stands for them: rules only ever come in."""
        feed = read_batches(self.spark, f"{self.root}/rules", RULE_FEED)
        return parse_rule_changes(feed, FACT_RULE_FIELDS), feed.select("seq").distinct().count()

    def _write(self, changes: DataFrame, cause: str, batch_id: int, corrects: bool) -> None:
        rules, revision = self._rules()
        routed = with_rule(changes, rules)
        target = F.when(F.size("data") > 0, F.col("rule.sink_table"))
        message = typed_object(keep_columns(F.col("data"), F.col("rule.sink_columns")), F.col("types"))
        # A correction also reaches every topic that any version of the rule has named.
        topics = F.array_distinct(F.col("versions.sink_table")) if corrects else F.array(target)
        rows = routed.select(F.col("seq").cast("string").alias("key"), target.alias("target"), message.alias("message"),
                             F.explode(topics).alias("topic")).where("topic is not null")
        rows = rows.select("key", F.when(F.col("topic") == F.col("target"), F.col("message")).alias("value"),
                           F.lit(revision).cast("long").alias("revision"), "topic")
        self._land(rows, f"topics/cause={cause}", batch_id, "topic")

    def write_changes(self, batch: DataFrame, batch_id: int) -> None:
        """Land a batch of ``typed_changes``, laid out by table, and route it."""
        path = self._land(batch, "changes", batch_id, "table")
        self._write(self.spark.read.schema(CHANGES).parquet(path), "changes", batch_id, corrects=False)

    def write_rules(self, batch: DataFrame, batch_id: int) -> None:
        """Land a batch of the rule feed, and correct the facts of the tables that it names."""
        write_batch(batch.select("seq", "value"), f"{self.root}/rules", batch_id)
        named = parse_rule_changes(batch, FACT_RULE_FIELDS).where("source_table is not null and ts_ms is not null")
        since = {r["source_table"]: r["since"] for r in named.groupBy("source_table").agg(F.min("ts_ms").alias("since")).collect()}
        # Rules are few; their tables and times become filters on the stored changes.
        concerned = F.lit(False)
        for table, ts in since.items():
            concerned = concerned | (F.col("table") == table) & (F.col("ts") >= ts)
        self._write(read_batches(self.spark, f"{self.root}/changes", CHANGES).where(concerned), "rules", batch_id, corrects=True)

    def read(self) -> DataFrame:
        """``(seq, sink_table, data, value_types)`` of all topics as they stand."""
        messages = self.spark.read.schema(MESSAGES).option("basePath", f"{self.root}/topics").parquet(f"{self.root}/topics/cause=*/batch_id=*")
        latest = messages.groupBy("topic", "key").agg(F.max_by("value", "revision").alias("value")).where("value is not null")
        return latest.select(F.col("key").cast("long").alias("seq"), F.col("topic").alias("sink_table"),
                             text_map(F.col("value")).alias("data"), value_types(F.col("value")).alias("value_types"))
