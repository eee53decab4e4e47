"""The whole-warehouse build, its publication and the audit of dropped records.

All records are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from emporia.plans import drops, facts, routing, warehouse
from emporia.sinks.serving import ServingTable
from emporia.sinks.warehouse import Warehouse, input_version
from tests.conftest import change, feed, rows


def land(spark, folder, changes, logs=(), rules=()):
    for name, records in {"topic_db": changes, "topic_log": logs, "fact_rule_feed": rules, "dim_rule_feed": []}.items():
        feed(spark, list(enumerate(records, 1))).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("1201", "good")], "dic_code string, dic_name string").write.mode("overwrite").parquet(f"{folder}/base_dic.parquet")
    spark.createDataFrame([(1, "s1,5,6"), (2, "s1,x,6"), (3, "")], "seq long, line string").write.mode("overwrite").parquet(f"{folder}/sensor_feed.parquet")
    return folder


CHANGES = [
    change("comment_info", "insert", 1, {"id": 1, "appraise": "1201"}), change("comment_info", "insert", 2, {"id": 2, "appraise": "9"}),
    change("comment_info", "insert", 2, {"id": 2, "appraise": "9"}), change("comment_info", "insert", 3, {"id": 3, "appraise": None}),
    change("comment_info", "insert", 3, {"id": 3, "appraise": "9"}, database="other"),
    change("order_detail", "insert", 1, {"id": 1, "order_id": 7}), change("order_detail", "insert", 6001, {"id": 2, "order_id": 7}),
    change("order_info", "insert", 999, {"id": 7}), change("order_info", "insert", 1000, {"id": 7}), "{cut", None, "[1]", "",
    change("favor", "insert", 9, {"id": 1}), change("favor", "insert", 9, {}), change("favor", "insert", 9, None), change("favor", "insert", 3, {}),
]
LOGS = [{"common": {"mid": "m"}, "page": {"page_id": "home"}, "ts": 5}, {"common": {"mid": "m"}, "ts": 5}, {"common": {}, "start": {}, "ts": 5},
        {"common": {"mid": "m"}, "start": {"entry": "icon"}}, {"common": {"mid": "m"}, "start": {"entry": "icon"}, "ts": 90_000_000}, None]
RULES = [{"before": None, "op": "r", "ts_ms": 5, "after": {"source_table": "favor", "source_type": "insert", "sink_table": "favors", "sink_columns": "id"}}]


def test_every_check_counts_what_it_drops(spark, tmp_path):
    got = drops.dropped_record_audit(spark, land(spark, str(tmp_path), CHANGES, LOGS, RULES))
    assert {(r.source, r.reason): (r.seen, r.dropped) for r in got.collect()} == {
        ("topic_db", "unparseable"): (17, 4), ("topic_log", "unparseable"): (6, 1), ("topic_log", "incomplete"): (5, 3),
        ("sensor_feed", "malformed"): (3, 2), ("fact_routing", "no_data"): (3, 2), ("fact_comment", "unknown_code"): (3, 2),
        ("fact_order_detail", "no_header"): (2, 1)}


def test_checks_without_records_count_zero(spark, tmp_path):
    got = drops.dropped_record_audit(spark, land(spark, str(tmp_path), []))
    assert got.count() == 7 and got.where("source != 'sensor_feed' and (seen != 0 or dropped != 0)").count() == 0


def test_built_tables_hold_the_rows_of_the_jobs(spark, tmp_path):
    root, target = land(spark, f"{tmp_path}/in", CHANGES, LOGS, RULES), f"{tmp_path}/warehouse"
    tables = warehouse.built_warehouse(spark, root, target)
    order_lines = facts.fact_order_detail(spark, root)
    assert rows(tables["fact_order_detail"].select(order_lines.columns)) == rows(order_lines)
    routed = routing.fact_routing(spark, root)
    assert rows(tables["routed_facts"].select(routed.columns)) == rows(routed) != []
    assert rows(tables["traffic_start_log"], "event_date") == [("1970-01-02",)]
    stored = {name: rows(table) for name, table in tables.items()}
    again = warehouse.built_warehouse(spark, root, target)
    assert {name: rows(table) for name, table in again.items()} == stored
    assert spark.read.parquet(f"{target}/manifest").select("version").distinct().count() == 1
    # New input makes a new version; the one before stays readable.
    more = warehouse.built_warehouse(spark, land(spark, root, CHANGES + [change("order_detail", "insert", 2, {"id": 3, "order_id": 7})], LOGS, RULES), target)
    assert more["fact_order_detail"].count() == again["fact_order_detail"].count() + 1


def test_rows_of_all_tables_are_counted_together(spark, tmp_path):
    # The routed table has the name of another one; both keep their own count.
    rules = [RULES[0] | {"after": RULES[0]["after"] | {"sink_table": "fact_comment"}}]
    got = warehouse.warehouse_daily_build(spark, land(spark, str(tmp_path), CHANGES, LOGS, rules))
    assert rows(got) == [("fact_comment", "1970-01-01", 1), ("fact_comment", "1970-01-01", 1), ("fact_order_detail", "1970-01-01", 1),
                         ("traffic_page_log", "1970-01-01", 1), ("traffic_start_log", "1970-01-02", 1)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_changes_of_tables_without_rules_are_not_read(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "table string, seq long").write.partitionBy("table").parquet(f"{tmp_path}/changes")
    changes = spark.read.parquet(f"{tmp_path}/changes")
    rules = spark.createDataFrame([("b",), ("b",), (None,), ("c",)], "source_table string")
    got = warehouse.with_rules(changes, rules)
    assert rows(got, "seq") == [(2,)] and rows(warehouse.with_rules(changes, rules.limit(0))) == []
    assert re.search(r"PartitionFilters: \[[^\]]*table#\d+ IN", got._jdf.queryExecution().executedPlan().toString())


def test_a_failed_build_is_not_published(spark, tmp_path):
    store, good = Warehouse(spark, str(tmp_path)), spark.range(3).withColumn("day", F.lit(None).cast("string"))
    broken = good.withColumn("id", F.raise_error(F.lit("broken")).cast("long"))
    assert store.build("one", lambda: {"a": (good, ["day"]), "b": (good.limit(0), [])})
    with pytest.raises(Exception, match="broken"):
        store.build("two", lambda: {"a": (good.union(good), ["day"]), "b": (broken, [])})
    assert {name: table.count() for name, table in store.tables().items()} == {"a": 3, "b": 0}
    assert store.build("two", lambda: {"a": (good.union(good), ["day"])}) and not store.build("two", lambda: {})
    assert store.tables()["a"].count() == 6 and store.tables("one")["a"].count() == 3


def test_input_version_ignores_the_order_of_rows(spark):
    one = spark.range(50).selectExpr("id", "string(id) v")
    assert input_version([one]) == input_version([one.repartition(7)]) != input_version([one.union(one)])
    assert input_version([one.limit(0)]) != input_version([one])


def test_serving_table_reports_unreadable_labels(spark, tmp_path):
    table = ServingTable(spark, f"{tmp_path}/serving")
    assert table.load(spark.range(3), "first") and not table.load(spark.range(3), "first")
    assert table.read().count() == 3
    (tmp_path / "serving/_labels/part-broken.parquet").write_text("deliberately corrupted for this test")
    with pytest.raises(Exception):
        table.load(spark.range(3), "first")
