"""Rule-driven routing of simple facts.

Fact rules map a source table and change type to a fact topic and its
columns.  Each change is routed by the rule version in force at its event
time; a deleted rule always stops routing.  Rules are configuration-sized and
broadcast; rule versions are resolved with array functions, so routing is a
single map-side pass over the changes after the replay collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_ZONE
from emporia.functions.calendar import local_date
from emporia.functions.json import text_map, typed_object, value_types
from emporia.session import run_dir
from emporia.sinks.topics import read_fan_out, write_fan_out
from emporia.sources.changes import distinct_messages, of_tables, parse_changes
from emporia.sources.feeds import read_feed, read_table
from emporia.sources.rules import (FACT_RULE_FIELDS, current_rules, keep_columns, parse_rule_changes,
                                   rule_at, rule_versions)


def fact_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    return parse_rule_changes(read_table(spark, root, "fact_rule_feed"), FACT_RULE_FIELDS)


def fact_rules_current(spark: SparkSession, root: str) -> DataFrame:
    """Fact routing rules in force after the whole rule feed."""
    return current_rules(fact_rule_changes(spark, root), ["source_table", "source_type"], FACT_RULE_FIELDS)


def with_rule(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Changes whose table and type have a rule: with all its ``versions``, and in ``rule`` the one in force at their ``ts``.

    ``rule`` is NULL before the first version and after a delete.
    """
    versions = F.broadcast(rule_versions(rule_changes, ["source_table", "source_type"], FACT_RULE_FIELDS)
                           .withColumnRenamed("source_table", "__t").withColumnRenamed("source_type", "__y"))
    matched = changes.join(versions, (F.col("table") == F.col("__t")) & (F.col("type") == F.col("__y")), "inner")
    latest = rule_at("versions", "ts")
    return matched.drop("__t", "__y").withColumn("rule", F.when(latest["op"] != "d", latest))


def route_facts(changes: DataFrame, rule_changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(seq, ts, sink_table, data)`` and the columns in ``keep`` for changes with a live rule at their ``ts``.

    Changes without a non-empty ``data`` object are dropped and counted in the
    observation ``routing_missing_data``.
    """
    matched = with_rule(changes, rule_changes).where(F.col("rule").isNotNull())
    has_data = F.coalesce(F.size("data") > 0, F.lit(False))
    matched = matched.observe("routing_missing_data", F.count(F.when(~has_data, 1)).alias("dropped"))
    return matched.where(has_data).select(
        "seq", "ts", F.col("rule.sink_table").alias("sink_table"),
        keep_columns(F.col("data"), F.col("rule.sink_columns")).alias("data"), *keep)


def _routed(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    rule_changes = fact_rule_changes(spark, root)
    # Only messages of tables with a rule reach the shuffle that drops replays.
    messages = distinct_messages(of_tables(read_feed(spark, root, "topic_db"), rule_changes))
    return route_facts(parse_changes(messages.withColumn("text", F.col("value")), keep), rule_changes, keep)


def routed_fact_volume(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows per routed fact topic and day of the change, to watch what the rules let through."""
    return (_routed(spark, root).groupBy("sink_table", local_date(F.col("ts"), zone).alias("event_date"))
            .agg(F.count("*").alias("row_ct")))


def fact_routing(spark: SparkSession, root: str) -> DataFrame:
    """Simple facts, each written to the topic that its live rule names and pruned to the rule's columns.

    Values keep the JSON types of the source.  Returned as the topics' consumers read them.
    """
    topics = run_dir(spark, "routed-facts")
    message = typed_object(F.col("data"), value_types(F.col("text"), "data"))
    write_fan_out(_routed(spark, root, ["text"]).withColumn("message", message), topics, payload="message", key="seq")
    return read_fan_out(spark, topics).select(
        F.col("key").cast("long").alias("seq"), F.col("topic").alias("sink_table"), text_map(F.col("value")).alias("data"))
