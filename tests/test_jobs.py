"""Jobs over small landed tables that are made up for the test, with their expected rows written out."""

import json
from datetime import datetime, timedelta

import pytest

from emporia.plans import demos, dimensions, traffic
from emporia.sources import dictionary, text
from tests.conftest import change, feed, rows

DAY = 1_772_380_800_000  # 2026-03-02 00:00 at UTC+8


@pytest.fixture
def landed(spark, tmp_path):
    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def sensor_lines(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq long, line string")


def at(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def test_sensor_windows(spark, landed):
    lines = ["a,0,2", "a,9999,3", "a,10000,7", "a,1,4,extra", "b,-1,-5", "a,0,2", "a, 5,1", "a,5", "", "id,ts,vc"]
    root = landed(sensor_feed=sensor_lines(spark, *lines))
    bounds = [("a", at(0), at(10_000)), ("a", at(10_000), at(20_000)), ("b", at(-10_000), at(0))]
    totals = [(11, 4), (7, 1), (-5, 1)]
    assert rows(demos.sensor_window_reduce(spark, root)) == sorted((b + t for b, t in zip(bounds, totals)), key=repr)
    assert rows(demos.sensor_window_process(spark, root)) == sorted((b + t for b, t in zip(bounds, totals)), key=repr)
    assert rows(demos.sensor_window_aggregate(spark, root)) == sorted(
        (b + (str(10 + t),) for b, (t, _) in zip(bounds, totals)), key=repr)


def test_readings_are_projected_mapped_and_set_aside(spark, landed):
    table = sensor_lines(spark, "a,1,2", " b ,3,-4", "c,x,1", "d,5,2147483648")
    root = landed(sensor_feed=table)
    assert rows(demos.sensor_id_projection(spark, root)) == [(0, "a"), (1, " b ")]
    assert rows(demos.map_with_setup(spark, root)) == [(0, "a", 1, 2), (1, " b ", 3, -4)]
    assert rows(text.rejected_readings(table)) == [(2, "c,x,1"), (3, "d,5,2147483648")]


def test_dictionary_relation_and_snapshot(spark, landed):
    table = spark.createDataFrame([("10", "status", None), ("1001", None, "10")],
                                  "dic_code string, dic_name string, parent_code string").selectExpr(
        "*", "timestamp_ntz'2026-01-01 08:00:00' as create_time", "cast(null as timestamp_ntz) as operate_time")
    root = landed(base_dic=table)
    assert rows(dictionary.dictionary_lookup(spark, root)) == [("10", ("status",)), ("1001", (None,))]
    snapshot = dictionary.dictionary_camel_snapshot(spark, root)
    assert snapshot.columns == ["dicCode", "dicName", "parentCode", "createTime", "operateTime"]
    assert rows(snapshot) == [("10", "status", None, datetime(2026, 1, 1, 8), None),
                              ("1001", None, "10", datetime(2026, 1, 1, 8), None)]


LOGS = [
    (1, {"common": {"mid": "m1", "is_new": "1", "ar": 3}, "ts": DAY + 1999,
         "page": {"page_id": "home", "during_time": 1200}, "err": {"error_code": 7, "msg": "slow"},
         "displays": [{"item": "3", "pos_id": 4, "ar": "x"}, {"item": "5", "pos_id": 6, "pos_seq": 1}],
         "actions": [{"action_id": "tap", "item": "3", "ts": 12}]}),
    (2, {"common": {"mid": "m1", "is_new": "1"}, "ts": DAY + 86_400_000, "start": {"entry": "icon", "loading_time": 90}}),
    (3, {"common": {"is_new": "1"}, "ts": DAY, "page": {"page_id": "home"}}),
    (4, '{"common": {"mid": "m1"'),
]


def test_log_kinds(spark, landed):
    root = landed(topic_log=feed(spark, LOGS))
    assert rows(traffic.traffic_start_log(spark, root)) == [(2, "icon", 90, None, None, None)]
    assert rows(traffic.traffic_err_log(spark, root)) == [(1, 7, "slow")]
    shown = rows(traffic.traffic_display_log(spark, root), "seq", "pos", "mid", "is_new", "page_id", "ts", "item", "pos_id", "pos_seq")
    assert shown == [(1, 0, "m1", "1", "home", DAY + 1999, "3", 4, None), (1, 1, "m1", "1", "home", DAY + 1999, "5", 6, 1)]
    assert rows(traffic.log_calendar_columns(spark, root)) == [
        (1, DAY + 1999, "2026-03-02", "2026-03-02 00:00:01", "20260302", "2026-03-01"),
        (2, DAY + 86_400_000, "2026-03-03", "2026-03-03 00:00:00", "20260303", "2026-03-02")]


def test_records_with_context_are_flat_and_typed(spark, landed):
    root = landed(topic_log=feed(spark, LOGS))
    got = {(r.log_type, r.seq, r.pos): json.loads(r.record) for r in traffic.log_split_with_context(spark, root).collect()}
    first = LOGS[0][1]
    assert got == {
        ("err", 1, 0): first,
        ("page", 1, 0): {k: first[k] for k in ("common", "page", "ts")},
        ("display", 1, 0): {"item": "3", "pos_id": 4, "ar": 3, "mid": "m1", "is_new": "1", "ts": DAY + 1999},
        ("display", 1, 1): {"item": "5", "pos_id": 6, "pos_seq": 1, "ar": 3, "mid": "m1", "is_new": "1", "ts": DAY + 1999},
        ("action", 1, 0): {"action_id": "tap", "item": "3", "ar": 3, "mid": "m1", "is_new": "1", "ts": 12},
        # The device came back a day later, so it is no longer new.
        ("start", 2, 0): LOGS[1][1] | {"common": {"mid": "m1", "is_new": "0"}},
    }


def test_changed_keys(spark, landed):
    rule = {"source_table": "sku_info", "sink_table": "dim_sku", "sink_family": "info", "sink_columns": "id,name",
            "sink_row_key": "id"}
    rules = [(1, {"before": None, "after": rule, "op": "r", "ts_ms": DAY})]
    changes = [(1, change("sku_info", "insert", DAY + 1, {"id": 1, "name": "a"})),
               (2, change("sku_info", "update", DAY + 2, {"id": 2, "name": "b"}, {"name": "a"})),
               (3, change("sku_info", "update", DAY + 3, {"id": 2, "name": "c"}, {"name": "b"})),
               (4, change("sku_info", "delete", DAY + 4, {"id": 3, "name": "d"})),
               (5, change("sku_info", "delete", DAY + 5, {"id": None, "name": "e"})),
               (6, change("spu_info", "delete", DAY + 6, {"id": 9})),
               (7, change("sku_info", "delete", DAY - 1, {"id": 8}))]
    root = landed(topic_db=feed(spark, changes), dim_rule_feed=feed(spark, rules).select("seq", "value"))
    assert rows(dimensions.dim_changed_keys(spark, root)) == [("dim_sku", "2"), ("dim_sku", "3")]
