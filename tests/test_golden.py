"""Edge cases on small rows built here.  All records are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from emporia.functions.calendar import text_to_epoch_ms
from emporia.plans import demos, dimensions, facts, routing, traffic
from emporia.sources.changes import parse_changes, quarantine_reason, shop_changes
from emporia.sources.logs import clean_logs
from emporia.sources.rules import DIM_RULE_FIELDS, parse_rule_changes
from tests.conftest import change, feed, rows

T0 = 1_772_380_800_000  # 2026-03-02 00:00 at UTC+8


def names(spark, pairs):
    return spark.createDataFrame(pairs, "dic_code string, dic_name string")


def test_only_json_objects_parse(spark):
    raw = feed(spark, [(1, '{"a":1}'), (2, "{bad"), (3, ""), (4, "[1]"), (5, None), (6, "  "), (7, '"x"')])
    assert [r.seq for r in parse_changes(raw).collect()] == [1]
    reasons = dict(rows(quarantine_reason(raw).where("reason IS NOT NULL"), "seq", "reason"))
    assert reasons == {2: "malformed", 3: "empty", 4: "not_object", 5: "null", 6: "empty", 7: "not_object"}


def test_dimension_candidates(spark):
    raw = feed(spark, [
        (1, change("sku_info", "insert", T0, {"id": 1}, database="other")),
        (2, change("sku_info", "bootstrap-start", T0, {"id": 1})),
        (3, change("sku_info", "insert", T0, {})),
        (4, change("sku_info", "bootstrap-insert", T0, {"id": 1})),
        (5, {"database": "shopdb", "table": "sku_info", "ts": T0, "data": {"id": 1}}),
    ])
    kept = dimensions.dimension_candidates(parse_changes(raw)).select("seq")
    assert rows(kept) == [(4,), (5,)]


def test_clean_logs_drop_incomplete(spark):
    raw = feed(spark, [
        (1, {"common": {"is_new": "1"}, "page": {"page_id": "home"}, "ts": T0}),
        (2, {"common": {"mid": "m"}, "page": {"page_id": "home"}}),
        (3, {"common": {"mid": "m"}, "err": {"error_code": 1}, "ts": T0}),
        (4, {"common": {"mid": "m"}, "start": {"entry": "icon"}, "ts": T0}),
        (5, {"common": {"mid": "m"}, "start": {"entry": "icon"}, "ts": T0}),
    ])
    assert rows(clean_logs(raw).select("seq")) == [(4,)]


def test_cart_add_insert_or_increase(spark):
    raw = feed(spark, [
        (1, change("cart_info", "insert", T0, {"id": 1, "sku_num": 2})),
        (2, change("cart_info", "update", T0, {"id": 1, "sku_num": 5}, {"sku_num": 2})),
        (3, change("cart_info", "update", T0, {"id": 2, "sku_num": 10}, {"sku_num": 9})),
        (4, change("cart_info", "update", T0, {"id": 1, "sku_num": 3}, {"sku_num": 5})),
        (5, change("cart_info", "update", T0, {"id": 1, "sku_num": 3}, {"is_ordered": 0})),
        (6, change("cart_info", "delete", T0, {"id": 1, "sku_num": 3})),
        (7, change("cart_info", "insert", T0, {"id": 3, "sku_num": 2.5})),
        (8, change("cart_info", "insert", T0, {"id": 1, "sku_num": 2})),
    ])
    got = facts.cart_add_facts(shop_changes(raw, "shopdb", ["cart_info"]))
    assert rows(got, "seq", "sku_num") == [(1, 2), (2, 3), (3, 1)]


def test_unknown_codes(spark):
    raw = feed(spark, [
        (1, change("comment_info", "insert", T0, {"id": 1, "appraise": "1201"})),
        (2, change("comment_info", "insert", T0, {"id": 2, "appraise": "1205"})),
    ])
    got = facts.comment_facts(shop_changes(raw, "shopdb"), names(spark, [("1201", "good")]))
    assert rows(got, "id", "appraise_name") == [("1", "good")]


def _order(order_id, ts, seq):
    return (seq, change("order_info", "insert", ts, {"id": order_id, "user_id": 7, "province_id": 3}))


def _line(line_id, order_id, ts, seq, amount="10.50"):
    return (seq, change("order_detail", "insert", ts, {"id": line_id, "order_id": order_id, "sku_id": 1,
                                                       "split_total_amount": float(amount)}))


def test_coupon_joins_on_line_id(spark):
    raw = feed(spark, [
        _order(1, T0, 1), _line(11, 1, T0, 2), _line(12, 1, T0, 3),
        (4, change("order_detail_coupon", "insert", T0 + 1000, {"order_detail_id": 11, "coupon_id": 12})),
    ])
    got = facts.order_line_facts(shop_changes(raw, "shopdb"))
    assert rows(got, "id", "coupon_id", "split_total_amount") == [
        ("11", "12", Decimal("10.50")), ("12", None, Decimal("10.50"))]


def test_header_retention_is_inclusive(spark):
    raw = feed(spark, [_line(1, 1, T0, 1), _order(1, T0 + 5000, 2), _line(2, 2, T0, 3), _order(2, T0 + 5001, 4)])
    assert rows(facts.order_line_facts(shop_changes(raw, "shopdb")), "id") == [("1",)]


def test_cancel_window(spark):
    def cancel(order_id, ts, seq, source="1001"):
        return (seq, change("order_info", "update", ts, {"id": order_id, "order_status": "1003",
                                                          "operate_time": "2026-03-02 01:00:00"},
                            {"order_status": source}))

    raw = feed(spark, [_order(1, T0, 1), _line(11, 1, T0, 2), cancel(1, T0 + 1_805_000, 3),
                       _order(2, T0, 4), _line(21, 2, T0, 5), cancel(2, T0 + 1_806_000, 6),
                       _order(3, T0, 7), _line(31, 3, T0, 8), cancel(3, T0 + 1000, 9, "1002")])
    ch = shop_changes(raw, "shopdb")
    got = facts.cancel_facts(ch, facts.order_line_facts(ch))
    assert rows(got, "id", "date_id", "split_original_amount") == [("11", "2026-03-02", None)]


def test_payment_window_bounds(spark):
    offsets = [-901, -900, -6, -5, 5, 6, 900, 901]
    recs = []
    for i, off in enumerate(offsets):
        o = 100 + i
        recs += [_order(o, T0, 3 * i), _line(o * 10, o, T0, 3 * i + 1),
                 (3 * i + 2, change("payment_info", "update", T0 + off * 1000,
                                    {"order_id": o, "payment_status": "1602", "payment_type": "1104"},
                                    {"payment_status": "1601"}))]
    ch = shop_changes(feed(spark, recs), "shopdb")
    lines = facts.order_line_facts(ch)
    dic = names(spark, [("1101", "card")])

    def matched(window):
        got = facts.payment_facts(ch, lines, dic, window)
        return sorted(offsets[int(r.order_id) - 100] for r in got.collect())

    assert matched(facts.PAYMENT_WINDOW_MS) == [-5, 5, 6, 900]
    assert matched(facts.PAYMENT_WINDOW_LITERAL_MS) == [-900, -6, -5, 5]
    assert {r.payment_type_name for r in facts.payment_facts(ch, lines, dic).collect()} == {None}


def test_refund_payment_needs_all_three(spark):
    def upd(seq, table, col, to, data):
        return (seq, change(table, "update", T0, dict(data, **{col: to}), {col: "0701"}))

    raw = feed(spark, [
        upd(1, "refund_payment", "refund_status", "1602", {"id": 1, "order_id": 5, "sku_id": 2, "payment_type": "1101",
                                                           "total_amount": 3.5, "callback_time": "2026-03-04 10:00:00"}),
        upd(2, "order_refund_info", "refund_status", "0705", {"order_id": 5, "sku_id": 2, "refund_num": 1}),
        upd(3, "order_info", "order_status", "1006", {"id": 5, "user_id": 9, "province_id": 4}),
        upd(4, "refund_payment", "refund_status", "1602", {"id": 2, "order_id": 5, "sku_id": 3, "payment_type": "1101"}),
    ])
    got = facts.refund_payment_facts(shop_changes(raw, "shopdb"), names(spark, [("1101", "card")]))
    assert rows(got, "id", "user_id", "refund_num", "date_id") == [("1", "9", "1", "2026-03-04")]


def _log(mid, ts, is_new, page="home"):
    common = {"mid": mid}
    if is_new is not None:
        common["is_new"] = is_new
    return {"common": common, "page": {"page_id": page}, "ts": ts}


def test_visitor_flag_repair(spark):
    day = 86_400_000
    raw = feed(spark, [
        (1, _log("a", T0, "1")), (2, _log("a", T0 + 1000, "1")), (3, _log("a", T0 + day, "1")),
        (4, _log("b", T0, "0")), (5, _log("b", T0 + 1000, "1")),
        (6, _log("c", T0 + day, "1")), (7, _log("c", T0, "1")),
        (8, _log("d", T0, None)), (9, _log("d", T0 + 1000, "1")),
    ])
    got = traffic.with_repaired_flag(clean_logs(raw))
    assert rows(got, "seq", "is_new") == [(1, "1"), (2, "1"), (3, "0"), (4, "0"), (5, "0"),
                                          (6, "1"), (7, "0"), (8, None), (9, "0")]


def test_log_split_kinds(spark):
    page_log = {"common": {"mid": "m", "is_new": "0"}, "page": {"page_id": "good_detail", "item": "7"},
                "err": {"error_code": 1234, "msg": "boom"}, "ts": T0,
                "displays": [{"item": "1"}, {"item": "2"}], "actions": [{"action_id": "cart_add", "ts": 5}]}
    start_log = {"common": {"mid": "m"}, "start": {"entry": "icon"}, "page": {"page_id": "home"},
                 "displays": [{"item": "3"}], "ts": T0 + 1}
    logs = traffic.with_repaired_flag(clean_logs(feed(spark, [(1, page_log), (2, start_log)])))
    split = traffic.split_records(logs)
    assert rows(split, "log_type", "seq", "pos", "item", "error_code") == sorted([
        ("err", 1, 0, None, 1234), ("page", 1, 0, "7", None), ("display", 1, 0, "1", None),
        ("display", 1, 1, "2", None), ("action", 1, 0, None, None), ("start", 2, 0, None, None)], key=repr)
    assert rows(traffic.action_records(logs), "ts", "action_id") == [(T0, "cart_add")]
    assert rows(traffic.page_records(logs), "seq") == [(1,)]


def _rule(seq, op, ts, rule, before=None):
    return (seq, {"before": before if op != "d" else rule, "after": None if op == "d" else rule, "op": op,
                  "ts_ms": ts})


def test_dimension_merge_and_delete(spark):
    rule = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id,a,b",
            "sink_row_key": "id"}
    rules = parse_rule_changes(feed(spark, [_rule(1, "r", 0, rule)]), DIM_RULE_FIELDS)
    ch = lambda seq, typ, ts, data: (seq, change("t", typ, ts, data))
    base = [ch(10, "insert", 1, {"id": 1, "a": 1, "b": 2}), ch(11, "update", 2, {"id": 1, "a": 3, "b": None})]
    got = dimensions.dimension_rows(parse_changes(feed(spark, base)), rules)
    assert [r.cells for r in got.collect()] == [{"id": "1", "a": "3", "b": "2"}]
    more = base + [ch(12, "delete", 3, {"id": 1, "a": 3}), ch(13, "insert", 4, {"id": 1, "a": 4})]
    got = dimensions.dimension_rows(parse_changes(feed(spark, more)), rules)
    assert [r.cells for r in got.collect()] == [{"id": "1", "a": "4"}]


def test_rule_edit_empties_and_columns_match_exactly(spark):
    rule = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id, name",
            "sink_row_key": "id"}
    edited = dict(rule, sink_columns="id,name")
    ch = [(10, change("t", "insert", 5, {"id": 1, "name": "x"}))]
    rules = parse_rule_changes(feed(spark, [_rule(1, "r", 0, rule)]), DIM_RULE_FIELDS)
    got = dimensions.dimension_rows(parse_changes(feed(spark, ch)), rules)
    assert [r.cells for r in got.collect()] == [{"id": "1"}]
    rules = parse_rule_changes(feed(spark, [_rule(1, "r", 0, rule), _rule(2, "u", 9, edited, rule)]), DIM_RULE_FIELDS)
    assert dimensions.dimension_rows(parse_changes(feed(spark, ch)), rules).count() == 0


def test_deleted_fact_rule_stops_routing(spark):
    rule = {"source_table": "t", "source_type": "insert", "sink_table": "dwd_t", "sink_columns": "id"}
    rules = parse_rule_changes(feed(spark, [_rule(1, "r", 0, rule), _rule(2, "d", 10, rule)]),
                               ["source_table", "source_type", "sink_table", "sink_columns"])
    ch = parse_changes(feed(spark, [(5, change("t", "insert", 5, {"id": 1, "x": 2})),
                                    (6, change("t", "insert", 11, {"id": 2}))]))
    assert rows(routing.route_facts(ch, rules), "seq", "data") == [(5, {"id": "1"})]


def test_epoch_ms_at_zone(spark):
    df = spark.createDataFrame([("1970-01-02 08:00:00",), ("bad",)], "s string")
    got = [r[0] for r in df.select(text_to_epoch_ms(F.col("s"), "+08:00")).collect()]
    assert got == [86_400_000, None]


def test_word_tokens_follow_java_split(spark):
    lines = spark.createDataFrame([(1, "a b  a"), (2, ""), (3, "   "), (4, " b "), (5, "A\tb")], "seq long, line string")
    got = dict(rows(demos.word_counts(lines), "word", "cnt"))
    assert got == {"a": 2, "b": 2, "": 3, "A\tb": 1}


def test_running_sum_and_windows(spark):
    lines = spark.createDataFrame([(i, f"s1,{T0 + i},{v}") for i, v in enumerate([2, 3, 4, 5])] + [(9, "bad")],
                                  "seq long, line string")
    from emporia.sources.text import readings
    r = readings(lines)
    assert [x.vc_sum for x in demos.sensor_running_sums(r).orderBy("seq").collect()] == [2, 5, 9, 14]


def test_parity_keeps_negative_odd_out(spark):
    r = spark.createDataFrame([(1, -3), (2, -2), (3, 3), (4, 0)], "seq long, vc int")
    even, odd = demos.parity_branches(r)
    assert rows(even, "seq") == [(2,), (4,)] and rows(odd, "seq") == [(3,)]


def test_partition_by_value_places_rows(spark):
    r = spark.createDataFrame([(i, v) for i, v in enumerate([-4, -1, 0, 1, 2, 5, 7])], "seq long, vc int")
    placed = demos.partition_by_value(r, 3).select("partition_id", F.spark_partition_id().alias("p"))
    assert all(x.partition_id == x.p for x in placed.collect())


def test_upsert_topic_compacts_and_deletes(spark):
    from emporia.sinks.topics import compact, upsert_records
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 5)], "seq long, id string, v int")
    recs = upsert_records(df, ["id"]).unionByName(
        spark.createDataFrame([('{"id":"b"}', None, 0)], "key string, value string, seq long"))
    got = {r.key: r.value for r in compact(recs).collect()}
    assert got == {'{"id":"a"}': '{"seq":2,"id":"a","v":2}', '{"id":"b"}': '{"seq":3,"id":"b","v":5}'}
    tomb = spark.createDataFrame([('{"id":"a"}', None, 9)], "key string, value string, seq long")
    assert {r.key for r in compact(recs.unionByName(tomb)).collect()} == {'{"id":"b"}'}


def test_fact_topic_reads_by_field_name(spark):
    from emporia.sources.feeds import parse_fact_topic
    raw = feed(spark, [(1, {"id": "1", "extra": 2}), (2, None), (3, {"order_id": "9"})])
    got = rows(parse_fact_topic(raw, "id string, order_id string"))
    assert got == [("1", None), (None, "9")]
