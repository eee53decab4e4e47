"""One build of the whole warehouse from the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE, DEFAULT_ZONE
from emporia.functions.calendar import local_date
from emporia.plans import facts, traffic
from emporia.plans.dimensions import dim_rule_changes, dimension_rows
from emporia.plans.routing import fact_rule_changes, route_facts
from emporia.session import materialized, shared_dir
from emporia.sinks.warehouse import Warehouse, input_version
from emporia.sources.changes import distinct_messages, parse_changes
from emporia.sources.dictionary import code_names
from emporia.sources.feeds import read_feed, read_table
from emporia.sources.logs import clean_logs

#: Tables that hold those of many rules, each under its ``sink_table``.
BY_RULE = ["routed_facts", "dimensions"]


def warehouse_tables(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                     zone: str = DEFAULT_ZONE) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    """Every fact, log and dimension table with the columns it is partitioned by.

    Each feed is parsed once and order lines are joined once for all tables that
    need them.  ``event_date`` is the day of a row's time, or of its message's.
    """
    changes = materialized(parse_changes(distinct_messages(read_feed(spark, root, "topic_db"))), "table")
    shop, names = changes.where(F.col("database") == database), code_names(read_table(spark, root, "base_dic"))
    lines = materialized(facts.order_line_facts(shop))
    logs = materialized(traffic.with_repaired_flag(materialized(clean_logs(read_feed(spark, root, "topic_log"))), zone))
    day = local_date(F.col("ts"), zone).alias("event_date")
    dated = {
        "fact_cart_add": facts.cart_add_facts(shop),
        "fact_comment": facts.comment_facts(shop, names, zone),
        "fact_order_detail": lines,
        "fact_order_cancel": facts.cancel_facts(shop, lines),
        "fact_payment_success": facts.payment_facts(shop, lines, names),
        "fact_order_refund": facts.refund_facts(shop, names),
        "fact_refund_payment": facts.refund_payment_facts(shop, names),
        "traffic_page_log": traffic.page_records(logs),
        "traffic_start_log": traffic.start_records(logs, ["ts"]),
        "traffic_err_log": traffic.error_records(logs, ["ts"]),
        "traffic_display_log": traffic.display_records(logs),
        "traffic_action_log": traffic.action_records(logs),
    }
    tables = {name: (rows.select("*", day), ["event_date"]) for name, rows in dated.items()}
    fact_rules, dim_rules = fact_rule_changes(spark, root), dim_rule_changes(spark, root)
    tables["routed_facts"] = route_facts(with_rules(changes, fact_rules), fact_rules).select("*", day), ["sink_table", "event_date"]
    tables["dimensions"] = dimension_rows(with_rules(changes, dim_rules), dim_rules, database), ["sink_table"]
    return tables


def with_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes of the source tables that ``rules`` name; those of others are not read, as ``changes`` is laid out by table."""
    return changes.where(F.col("table").isin([r.source_table for r in rules.select("source_table").distinct().collect()]))


def built_warehouse(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Build the warehouse of the feeds below ``root`` into ``target``, unless it is there, and return its tables."""
    inputs = [read_table(spark, root, t) for t in ("topic_db", "topic_log", "dim_rule_feed", "fact_rule_feed")]
    version = input_version([*(t.select("seq", "value") for t in inputs), read_table(spark, root, "base_dic").select("dic_code", "dic_name")])
    warehouse = Warehouse(spark, target)
    warehouse.build(version, lambda: warehouse_tables(spark, root))
    return warehouse.tables(version)


def warehouse_daily_build(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored table and day, counted from the tables as they are read back; dimensions have no day."""
    def days(name: str, table: DataFrame) -> DataFrame:
        named = F.col("sink_table") if name in BY_RULE else F.lit(name)
        day = F.col("event_date") if "event_date" in table.columns else F.lit(None).cast("string")
        return table.select(F.lit(name).alias("stored_as"), named.alias("table_name"), day.alias("event_date"))

    tables = built_warehouse(spark, root, f"{shared_dir(spark)}/warehouse")
    rows = reduce(DataFrame.unionByName, (days(name, table) for name, table in tables.items()))
    return rows.groupBy("stored_as", "table_name", "event_date").agg(F.count("*").alias("row_ct")).drop("stored_as")
