"""Streaming dimension maintenance.

Two queries feed the dimension storage:

* the rule stream lands rule changes per micro-batch;
* the change stream parses messages and lands the dimension candidates.

The live view routes all landed changes by all landed rules, so a rule that
arrives after the changes it applies to still routes them, and rule edits take
effect without a restart.  A change counts by its position in the feed: a batch
applied twice, or replayed after a failed write, leaves the view unchanged.
Replayed messages land with a digest of their text and collapse in the view,
which looks only at the tables that rules name; so the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE
from emporia.plans.dimensions import dimension_candidates, dimension_rows
from emporia.sources.changes import parse_changes
from emporia.sources.rules import DIM_RULE_FIELDS, parse_rule_changes
from emporia.streaming.batches import read_batches, write_batch
from emporia.streaming.dedup import text_digest

RULE_FEED_SCHEMA = "seq long, value string"
CHANGE_SCHEMA = "seq long, database string, table string, type string, ts long, data map<string,string>, message binary"


class DimensionStore:
    """Dimension storage under one folder: ``rules/`` and ``changes/``."""

    def __init__(self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        # An empty first batch each: reading a store that has nothing yet is no error, and any error is a real one.
        write_batch(spark.createDataFrame([], RULE_FEED_SCHEMA), f"{self.root}/rules", -1)
        write_batch(spark.createDataFrame([], CHANGE_SCHEMA), f"{self.root}/changes", -1)

    def write_rules(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("seq", "value"), f"{self.root}/rules", batch_id)

    def write_changes(self, batch: DataFrame, batch_id: int) -> None:
        candidates = dimension_candidates(batch, self.database)
        write_batch(candidates.select("seq", "database", "table", "type", "ts", "data", "message"), f"{self.root}/changes", batch_id)

    def view(self) -> DataFrame:
        """Every live dimension row of what has landed so far: ``(sink_table, row_key, cells)``."""
        rules = parse_rule_changes(read_batches(self.spark, f"{self.root}/rules", RULE_FEED_SCHEMA), DIM_RULE_FIELDS)
        landed = read_batches(self.spark, f"{self.root}/changes", CHANGE_SCHEMA)
        named = landed.join(F.broadcast(rules.select(F.col("source_table").alias("table")).distinct()), "table", "left_semi")
        # Copies of a message differ in seq alone.
        changes = named.groupBy("message").agg(F.min("seq").alias("seq"), F.any_value(F.struct("database", "table", "type", "ts", "data")).alias("c"))
        return dimension_rows(changes.select("seq", "c.*"), rules, self.database)


def change_stream(feed: DataFrame) -> DataFrame:
    """Parsed changes for the dimension store's change writer, each with a digest of its message."""
    # A feed may have few partitions: all cores parse.
    return parse_changes(feed.select("seq", "value", text_digest().alias("message")).repartition("message"), ["message"])
