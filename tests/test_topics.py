"""What jobs write to topics and how messages keep their values.  All records are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from emporia.functions.json import exact_decimals
from emporia.plans import facts, routing
from emporia.sinks.topics import read_fan_out, write_fan_out, written_to
from emporia.sources.changes import of_tables, parse_changes
from tests.conftest import change, feed


def test_decimal_numbers_keep_their_text(spark):
    texts = [('{"a": 20.00, "b": 7, "c": "x 1.50, \\" 2.5", "d": [1.0, {"e": -1.20E+3}]}',
              '{"a": "20.00", "b": 7, "c": "x 1.50, \\" 2.5", "d": ["1.0", {"e": "-1.20E+3"}]}'),
             ('{"a": 1.}', '{"a": 1.}'), ('{"a": 01.5}', '{"a": 01.5}'), ("", ""), (None, None)]
    for got in spark.createDataFrame(texts, "text string, expected string").withColumn("text", exact_decimals(F.col("text"))).collect():
        assert got.text == got.expected


def test_changes_keep_amounts_as_written(spark):
    raw = feed(spark, [(1, '{"database":"shopdb","table":"t","type":"insert","ts":5,"data":{"price":20.00,"n":3}}')])
    row = parse_changes(raw).first()
    assert (row.data, row.ts) == ({"price": "20.00", "n": "3"}, 5)


def test_written_rows_read_back_equal(spark):
    made = spark.createDataFrame([(1, "a\nb", Decimal("20.00"), 7), (2, None, None, 8), (2, "", Decimal("0.10"), 9)],
                                 "id int, name string, price decimal(16,2), ts long")
    appended = written_to("test-rows")(lambda spark, root: made)(spark, "")
    assert appended.schema.simpleString() == made.schema.simpleString()
    assert sorted(appended.collect(), key=str) == sorted(made.collect(), key=str)
    latest = written_to("test-states", key=["id"])(lambda spark, root: made)(spark, "")
    assert sorted(tuple(r) for r in latest.collect()) == [(1, "a\nb", Decimal("20.00"), 7), (2, "", Decimal("0.10"), 9)]


def test_rows_fan_out_to_their_topics(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x", {"k": "v", "n": None}), (2, "y", {})], "seq long, sink_table string, data map<string,string>")
    write_fan_out(rows, str(tmp_path / "topics"), key="seq")
    got = read_fan_out(spark, str(tmp_path / "topics"), "map<string,string>").orderBy("key").collect()
    assert [tuple(r) for r in got] == [("x", "1", {"k": "v", "n": None}), ("y", "2", {})]


def test_only_tables_with_rules_are_kept(spark):
    raw = feed(spark, [(1, change("a", "insert", 1, {"id": 1})), (2, change("b", "insert", 1, {"id": 1})), (3, "{"), (4, None)])
    rules = spark.createDataFrame([("a",), ("a",), (None,)], "source_table string")
    assert [r.seq for r in of_tables(raw, rules).collect()] == [1]


def test_routed_volume_adds_up_to_routed_rows(spark, sf001):
    volume = routing.routed_fact_volume(spark, sf001)
    assert volume.agg(F.sum("row_ct")).first()[0] == routing.fact_routing(spark, sf001).count() > 0


def test_a_repeated_run_returns_the_same_rows(spark, sf001):
    first, second = facts.fact_cart_add(spark, sf001), facts.fact_cart_add(spark, sf001)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
