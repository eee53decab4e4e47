"""Live jobs over small feeds that arrive in parts, against the batch jobs over the whole feed.

All records are made up for the tests.
"""

import re

import pytest

from emporia.plans import facts, routing
from emporia.session import materialized
from emporia.sinks.topics import compact, upsert_records
from emporia.sources.changes import distinct_messages, parse_changes, shop_changes
from emporia.sources.feeds import FEED_SCHEMA, parse_fact_topic
from emporia.sources.rules import FACT_RULE_FIELDS, parse_rule_changes
from emporia.streaming import batches
from emporia.streaming.dimensions import DimensionStore, change_stream
from emporia.streaming.order_lines import VERSION, order_line_upserts
from emporia.streaming.routing import FactTopics, typed_changes
from tests.conftest import change, feed, rows


def parts_read(spark, folder, parts, start):
    """Land one part of a feed after the other; the stream stops and starts again after each."""
    for i, part in enumerate(parts):
        feed(spark, part).coalesce(1).write.parquet(f"{folder}/part={i}")
        stream = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
        query = start(stream)
        query.awaitTermination()
    return query


def line(id_, order, ts, **more):
    return change("order_detail", "insert", ts, {"id": id_, "order_id": order, "sku_id": 7, "sku_name": "x", "order_price": 2.5, "sku_num": 1,
                                                 "create_time": "t", "split_total_amount": 2.5} | more)


def header(order, ts, user):
    return change("order_info", "insert", ts, {"id": order, "user_id": user, "province_id": 3})


def promotion(line_id, order, ts, activity):
    return change("order_detail_activity", "insert", ts, {"order_detail_id": line_id, "order_id": order, "activity_id": activity, "activity_rule_id": 1})


ORDERS = [
    [(1, line(1, 10, 1000)), (2, promotion(1, 10, 2000, 5)), (3, line(2, 10, 1000, sku_name='é "\\u0001\n')), (4, line(3, 11, 1000)), (5, header(12, 900, 1)), (6, None)],
    # The header comes after its lines, one beyond the bound; a replayed promotion; a line after its header.
    [(7, header(10, 6000, 8)), (8, promotion(1, 10, 2000, 5)), (9, header(11, 6001, 8)), (10, line(4, 12, 1000)), (11, "{broken")],
    # Later matches replace earlier ones, also through the first copy of a replayed message.
    [(12, promotion(1, 10, 3000, 6)), (13, header(10, 1000, 9)), (14, header(10, 6000, 8)), (15, promotion(2, 10, 6001, 6)),
     (16, change("order_detail_coupon", "insert", 1500, {"order_detail_id": 4, "order_id": 12, "coupon_id": 2})),
     (17, line(4, 12, 1200, sku_id=None)), (18, line(None, 12, 1000)), (19, line(5, None, 1000))],
]


def test_live_order_lines_end_in_the_batch_fact(spark, tmp_path):
    writer = batches.batch_writer(f"{tmp_path}/topic", lambda batch, _: upsert_records(batch, ["id"], "version"))
    parts_read(spark, f"{tmp_path}/in", ORDERS, lambda stream: batches.start(order_line_upserts(stream), f"{tmp_path}/progress", writer))
    topic = batches.read_batches(spark, f"{tmp_path}/topic", f"key string, value string, version {VERSION}")
    want = facts.order_line_facts(materialized(shop_changes(feed(spark, sum(ORDERS, [])), "shopdb"), "table"))
    got = parse_fact_topic(compact(topic, "version").select("value"), want.schema)
    assert rows(got) == rows(want)
    assert {r.id: (r.user_id, r.activity_id, r.coupon_id) for r in got.collect()} == {
        "1": ("9", "6", None), "2": ("9", None, None), "4": ("1", None, "2"), None: ("1", None, None)}


def test_few_columns_of_an_order_pass_to_python(spark, tmp_path):
    lines = order_line_upserts(spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path)))
    plan = lines._jdf.queryExecution().analyzed().toString()
    passed, returned = re.search(r"FlatMapGroupsInPandasWithState.*? follow\((.*?)\)#\d+, \[(.*?)\]", plan).groups()
    assert [re.sub(r"#.*", "", c) for c in passed.split(", ")] == ["key", "event_time", "change"] and "," not in returned, plan


def test_state_of_finished_orders_is_released(spark, tmp_path):
    later = [(20, header(99, 10_000_000, 1))]
    query = parts_read(spark, f"{tmp_path}/in", [*ORDERS[:1], later, [(21, header(98, 10_000_001, 1))]], lambda stream: batches.start(
        order_line_upserts(stream, watermark="1 second"), f"{tmp_path}/progress", batches.batch_writer(f"{tmp_path}/topic")))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def rule(op, ts, table, type_, sink, columns):
    row = {"source_table": table, "source_type": type_, "sink_table": sink, "sink_columns": columns}
    return {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": ts}


CHANGES = [
    [(1, change("a", "insert", 100, {"id": 1, "price": 20.5, "ok": True, "none": None, "list": [1.5, "2"], "o": {"x": "é\"\n"}, "t": "5"})),
     (2, change("a", "insert", 200, {"id": 2})), (3, change("a", "update", 200, {"id": 3})), (4, change("b", "insert", 50, {"id": 4}))],
    [(5, change("a", "insert", 300, {"id": 5, "t": "[x]"})), (6, change("a", "insert", 200, {"id": 2})), (7, change("b", "insert", 500, {})),
     (8, change("a", "insert", 400, {"id": 8}))],
    [(9, change("b", "insert", 500, {"id": 9, "price": 1}))],
]
RULES = [
    [(1, rule("r", 150, "a", "insert", "facts_a", "id,t"))],
    # Late rules: one older than what is written, one that moves a topic, one that ends it.
    [(2, rule("c", 90, "a", "insert", "facts_old", "id,price,ok,none,list,o,t")), (3, rule("u", 300, "a", "insert", "facts_new", "id,t"))],
    [(4, rule("d", 400, "a", "insert", "facts_new", "id,t")), (5, rule("c", 60, "b", "insert", "facts_b", "id"))],
]


@pytest.mark.parametrize("rules_first", [True, False])
def test_live_routing_is_corrected_by_late_rules(spark, tmp_path, rules_first):
    topics = FactTopics(spark, f"{tmp_path}/facts")

    def twice(write):
        def run(batch, batch_id):
            write(batch, batch_id)
            write(batch, batch_id)
        return run

    jobs = [lambda: parts_read(spark, f"{tmp_path}/in", CHANGES, lambda s: batches.start(typed_changes(s), f"{tmp_path}/p1", twice(topics.write_changes))),
            lambda: parts_read(spark, f"{tmp_path}/rules", RULES, lambda s: batches.start(s, f"{tmp_path}/p2", twice(topics.write_rules)))]
    for job in jobs[::-1] if rules_first else jobs:
        job()
    got = {r.seq: (r.sink_table, r.data, r.value_types) for r in topics.read().collect()}
    batch = routing.route_facts(parse_changes(distinct_messages(feed(spark, sum(CHANGES, [])))),
                                parse_rule_changes(feed(spark, sum(RULES, [])), FACT_RULE_FIELDS))
    assert {seq: found[:2] for seq, found in got.items()} == {r.seq: (r.sink_table, r.data) for r in batch.collect()}
    assert got[1] == ("facts_old", {"id": "1", "price": "20.5", "ok": "true", "none": None, "list": '[1.5,"2"]', "o": '{"x":"é\\"\\n"}', "t": "5"},
                      {"id": "number", "price": "number", "ok": "boolean", "none": "null", "list": "array", "o": "object", "t": "string"})
    assert {seq: sink for seq, (sink, *_) in got.items()} == {1: "facts_old", 2: "facts_a", 5: "facts_new", 9: "facts_b"}


def cart(id_, ts, sku_num, type_="insert", **more):
    return change("cart_info", type_, ts, {"id": id_, "user_id": 1, "sku_id": 2, "sku_num": sku_num}, **more)


def test_live_dimensions_keep_no_state_and_count_replays_at_their_first_place(spark, tmp_path):
    province = [change("base_province", "insert", 100, {"id": 1, "name": name}) for name in ("a", "b")]
    rule = {"source_table": "base_province", "sink_table": "dim", "sink_family": "info", "sink_columns": "id,name", "sink_row_key": "id"}
    store = DimensionStore(spark, f"{tmp_path}/store")
    # Both changes have the same time; the replay of the first does not overtake the second.
    query = parts_read(spark, f"{tmp_path}/in", [[(1, province[0]), (2, province[1])], [(3, province[0])]], lambda s: batches.start(
        change_stream(s), f"{tmp_path}/progress", store.write_changes))
    store.write_rules(feed(spark, [(1, {"before": None, "after": rule, "op": "r", "ts_ms": 50})]), 0)
    assert [(r.row_key, r.cells) for r in store.view().collect()] == [("1", {"id": "1", "name": "b"})]
    assert not query.lastProgress["stateOperators"]
