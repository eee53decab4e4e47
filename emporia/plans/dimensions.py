"""Rule-driven dimension maintenance.

Dimension rules say which source tables feed which dimension tables, which
columns to keep and which column is the row key.  Changes are routed by the
rule version in force at their event time, pruned to the rule's columns and
merged per ``(sink_table, row_key)`` cell by cell:

* a cell's value is its latest non-NULL value (by ``(ts, seq)``) since the
  later of the row's last ``delete`` and the table's last reset;
* a rule edit (``u``) empties its dimension table; a rule delete (``d``)
  drops it; a snapshot (``r``) or create (``c``) keeps rows.

The merge is a lattice: "latest by position" per cell and per row delete is
associative, commutative and idempotent.  That is what lets the streaming
form apply micro-batches in any grouping, and re-apply a replayed batch, with
the same final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE
from emporia.session import materialized
from emporia.sinks.topics import written_to
from emporia.sources.changes import distinct_messages, of_tables, parse_changes
from emporia.sources.feeds import read_feed, read_table
from emporia.sources.rules import (DIM_RULE_FIELDS, current_rules, keep_columns, parse_rule_changes,
                                   rule_at, rule_versions)

BOOTSTRAP_MARKERS = ["bootstrap-start", "bootstrap-complete"]


def dimension_candidates(changes: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Changes fit for dimensions: right database, non-empty ``data``, and not
    a bootstrap start/complete marker (a missing type passes)."""
    return changes.where((F.col("database") == database) & (F.size("data") > 0)
                         & ~F.coalesce(F.col("type").isin(BOOTSTRAP_MARKERS), F.lit(False)))


def dim_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    return parse_rule_changes(read_table(spark, root, "dim_rule_feed"), DIM_RULE_FIELDS)


def dim_rules_current(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rules in force after the whole rule feed."""
    return current_rules(dim_rule_changes(spark, root), ["source_table"], DIM_RULE_FIELDS)


def table_events(rule_changes: DataFrame) -> DataFrame:
    """``(sink_table, op, ts_ms, seq)``: what each rule change does to each
    dimension table.  An edit that moves a rule to another table drops the
    old one."""
    own = rule_changes.select("sink_table", "op", "ts_ms", "seq")
    moved = rule_changes.where(
        (F.col("op") == "u") & F.col("before").getItem("sink_table").isNotNull()
        & ~F.col("before").getItem("sink_table").eqNullSafe(F.col("after").getItem("sink_table"))
    ).select(F.col("before").getItem("sink_table").alias("sink_table"), F.lit("d").alias("op"), "ts_ms", "seq")
    return own.unionByName(moved).where(F.col("sink_table").isNotNull())


def table_lifecycle(rule_changes: DataFrame) -> DataFrame:
    """Per dimension table: active now, first creation, last reset, change count."""
    ev = table_events(rule_changes)
    return ev.groupBy("sink_table").agg(
        (F.max_by(F.col("op"), F.struct("ts_ms", "seq")) != "d").alias("active"),
        F.min(F.when(F.col("op").isin("r", "c"), F.col("ts_ms"))).alias("created_ts_ms"),
        F.max(F.when(F.col("op") == "u", F.col("ts_ms"))).alias("last_reset_ts_ms"),
        F.count("*").alias("changes"))


def dim_table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle of each dimension table under rule changes."""
    return table_lifecycle(dim_rule_changes(spark, root))


def table_resets(rule_changes: DataFrame) -> DataFrame:
    """``(sink_table, active, reset_ts_ms)``: rows older than the last edit or
    drop of their table are gone."""
    ev = table_events(rule_changes)
    return ev.groupBy("sink_table").agg(
        (F.max_by(F.col("op"), F.struct("ts_ms", "seq")) != "d").alias("active"),
        F.max(F.when(F.col("op").isin("u", "d"), F.col("ts_ms"))).alias("reset_ts_ms"))


def route_dimension_changes(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Changes with the rule in force at their ``ts``: ``sink_table``,
    ``row_key`` and the pruned ``payload``.  Unrouted changes and changes
    without a row key drop out."""
    versions = F.broadcast(rule_versions(rule_changes, ["source_table"], DIM_RULE_FIELDS)
                           .withColumnRenamed("source_table", "__source_table"))
    routed = (changes.join(versions, F.col("table") == F.col("__source_table"), "inner")
              .withColumn("rule", rule_at("versions", "ts"))
              .where(F.col("rule").isNotNull() & (F.col("rule.op") != "d")))
    payload = keep_columns(F.col("data"), F.col("rule.sink_columns"))
    routed = routed.select("seq", "ts", "type", F.col("rule.sink_table").alias("sink_table"),
                           payload.alias("payload"), F.col("rule.sink_row_key").alias("sink_row_key"))
    return (routed.withColumn("row_key", F.try_element_at(F.col("payload"), F.col("sink_row_key")))
            .where(F.col("row_key").isNotNull()).drop("sink_row_key"))


def cell_partials(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce routed changes to mergeable partials.

    ``cells``: per ``(sink_table, row_key, k)`` the latest non-NULL value ``v``
    and its position ``at``; ``deletes``: per row the position of its latest
    delete.  Partials of any split of the changes merge with ``merge_partials``
    to the partials of the whole.
    """
    pos = F.struct("ts", "seq")
    deletes = (routed.where(F.col("type") == "delete").groupBy("sink_table", "row_key")
               .agg(F.max(pos).alias("deleted_at")))
    cells = (routed.where(~F.col("type").eqNullSafe(F.lit("delete")))
             .select("sink_table", "row_key", "ts", "seq", F.explode("payload").alias("k", "v"))
             .where(F.col("v").isNotNull())
             .groupBy("sink_table", "row_key", "k")
             .agg(F.max_by("v", pos).alias("v"), F.max(pos).alias("at")))
    return cells, deletes


def merge_partials(cells: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge stacked partials (e.g. one set per micro-batch); idempotent."""
    cells = cells.groupBy("sink_table", "row_key", "k").agg(F.max_by("v", "at").alias("v"), F.max("at").alias("at"))
    deletes = deletes.groupBy("sink_table", "row_key").agg(F.max("deleted_at").alias("deleted_at"))
    return cells, deletes


def dimension_view(cells: DataFrame, deletes: DataFrame, resets: DataFrame) -> DataFrame:
    """Live rows from merged partials and table lifecycles.

    A cell survives when its table is active, it is at or after the table's
    last reset, and it is newer than its row's last delete.  Because each
    partial holds the latest position, filtering after the merge equals
    filtering the changes before it.
    """
    live = (cells.join(F.broadcast(resets), "sink_table", "inner")
            .where(F.col("active") & (F.col("reset_ts_ms").isNull() | (F.col("at.ts") >= F.col("reset_ts_ms"))))
            .join(deletes, ["sink_table", "row_key"], "left")
            .where(F.col("deleted_at").isNull() | (F.col("at") > F.col("deleted_at"))))
    return (live.groupBy("sink_table", "row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("cells")))


def dimension_rows(changes: DataFrame, rule_changes: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every live dimension row: ``(sink_table, row_key, cells)``."""
    routed = materialized(route_dimension_changes(dimension_candidates(changes, database), rule_changes))
    cells, deletes = cell_partials(routed)
    return dimension_view(cells, deletes, table_resets(rule_changes))


def ruled_changes(spark: SparkSession, root: str, rule_changes: DataFrame) -> DataFrame:
    """Replay-free changes of the tables that any rule names."""
    return parse_changes(distinct_messages(of_tables(read_feed(spark, root, "topic_db"), rule_changes)))


def dim_maintenance(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every configured dimension table, current after the whole change feed."""
    rule_changes = dim_rule_changes(spark, root)
    return dimension_rows(ruled_changes(spark, root, rule_changes), rule_changes, database)


def changed_keys(changes: DataFrame, rule_changes: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Dimension keys made stale by updates and deletes."""
    routed = route_dimension_changes(dimension_candidates(changes, database), rule_changes)
    return routed.where(F.col("type").isin("update", "delete")).select("sink_table", "row_key").distinct()


@written_to("dimension-keys-changed")
def dim_changed_keys(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Keys of dimension rows made stale by updates and deletes, for cache eviction."""
    rule_changes = dim_rule_changes(spark, root)
    return changed_keys(ruled_changes(spark, root, rule_changes), rule_changes, database)


def dimension_cells(dims: DataFrame, sink_table: str, cells: list[str], key_alias: str,
                    names: dict[str, str] | None = None) -> DataFrame:
    """One dimension table as columns: ``key_alias`` plus the named cells."""
    names = names or {}
    return dims.where(F.col("sink_table") == sink_table).select(
        F.col("row_key").alias(key_alias), *[F.col("cells").getItem(c).alias(names.get(c, c)) for c in cells])


def enrich_lines(lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Order lines with product and province attributes by row-key lookup.

    Lookups are left joins on the row key: a missing row or cell gives NULL
    and no line is dropped.  Dimension tables are keyed, so no line is
    multiplied.  Adaptive execution broadcasts a dimension measured small and
    splits a hot product's partition otherwise.
    """
    sku = dimension_cells(dims, "dim_sku_info", ["sku_name", "spu_id", "tm_id", "category3_id"], "__sku")
    prov = dimension_cells(dims, "dim_base_province", ["name"], "__prov", {"name": "province_name"})
    out = (lines.join(sku, F.col("sku_id") == F.col("__sku"), "left")
           .join(prov, F.col("province_id") == F.col("__prov"), "left"))
    return out.drop("__sku", "__prov")


def order_detail_enriched(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Order lines enriched with product and province attributes from the dimensions."""
    from emporia.plans.facts import order_line_facts, ORDER_TABLES
    from emporia.sources.changes import shop_changes
    raw = read_feed(spark, root, "topic_db")
    lines = order_line_facts(materialized(shop_changes(raw, database, ORDER_TABLES), "table"))
    lines = lines.select("id", "sku_id", "province_id")
    dims = dim_maintenance(spark, root, database)
    return enrich_lines(lines, dims).select("id", "sku_id", "province_id", "sku_name", "spu_id", "tm_id",
                                            "category3_id", "province_name")
