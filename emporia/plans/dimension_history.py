"""Every version of every dimension row, with the time it was valid.

A routed change starts a version of its row.  The version ends with the row's
next change, with its delete, or when a rule change empties or drops the table.
Its cells are the latest values since the row's last delete and the table's last
reset: a NULL in a change leaves the older value, as in the current tables, and
the versions still open are the rows of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE
from emporia.operators.carry import carried
from emporia.operators.running import ROWS_PER_BLOCK, running_totals
from emporia.plans.dimensions import dim_rule_changes, dimension_candidates, route_dimension_changes, ruled_changes, table_events
from emporia.session import materialized

ROW = ["sink_table", "row_key"]


def row_versions(changes: DataFrame, rule_changes: DataFrame, database: str = DEFAULT_DATABASE,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``seq, sink_table, row_key, version, valid_from, valid_to, ended_by, cells`` for every version of a row.

    ``changes`` are replay-free.  They apply in the order of ``(ts, seq)``, rule
    changes before row changes of the same time.  ``ended_by`` is ``change``,
    ``delete``, ``rule`` or NULL for an open version; ``version`` counts on
    after deletes and resets.
    """
    routed = materialized(route_dimension_changes(dimension_candidates(changes, database), rule_changes))
    gone, at = F.col("type").eqNullSafe("delete"), F.struct("ts", "seq")
    # Rules are few, and so are the columns they name.
    columns = sorted({c for r in rule_changes.select("sink_columns").distinct().collect() for c in (r[0] or "").split(",")})
    cells = {f"cell_{i}": F.struct(F.try_element_at("payload", F.lit(c)).alias("v"), at.alias("at")) for i, c in enumerate(columns)}
    cells = {n: F.when(~gone & c["v"].isNotNull(), c) for n, c in cells.items()}
    events = materialized(carried(routed, ROW, ["ts", "seq"], cells | {"deleted_at": F.when(gone, at)}, rows_per_block=rows_per_block))
    events = carried(events, ROW, ["ts", "seq"], {"next": F.struct("ts", gone.alias("delete"))}, forward=False, own=False,
                     rows_per_block=rows_per_block)
    versions = running_totals(materialized(events.where(~gone)), ROW, ["ts", "seq"], rows_per_block=rows_per_block)

    resets = table_events(rule_changes).where("op in ('u', 'd')").groupBy("sink_table").agg(F.collect_set("ts_ms").alias("resets"))
    versions = versions.join(F.broadcast(resets), "sink_table", "left")
    last_reset = F.array_max(F.filter("resets", lambda r: r <= F.col("ts")))
    next_reset = F.array_min(F.filter("resets", lambda r: r > F.col("ts")))
    by_rule = next_reset.isNotNull() & (F.col("next").isNull() | (next_reset <= F.col("next.ts")))

    def live(cell: str) -> F.Column:
        since_delete = F.col("deleted_at").isNull() | (F.col(f"{cell}.at") > F.col("deleted_at"))
        return F.when(since_delete & (last_reset.isNull() | (F.col(f"{cell}.at.ts") >= last_reset)), F.col(f"{cell}.v"))

    held = F.filter(F.array(*(F.struct(F.lit(c).alias("k"), live(f"cell_{i}").alias("v")) for i, c in enumerate(columns))),
                    lambda x: x["v"].isNotNull())
    return versions.select(
        "seq", *ROW, F.col("running_count").alias("version"), F.col("ts").alias("valid_from"),
        F.when(by_rule, next_reset).otherwise(F.col("next.ts")).alias("valid_to"),
        F.when(by_rule, "rule").when(F.col("next.delete"), "delete").when(F.col("next").isNotNull(), "change").alias("ended_by"),
        F.map_from_entries(held).alias("cells"))


def dimension_row_history(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every version of each dimension row over the whole change feed."""
    rule_changes = dim_rule_changes(spark, root)
    return row_versions(ruled_changes(spark, root, rule_changes), rule_changes, database)
