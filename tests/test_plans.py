"""Physical plan shape: pruned scans, broadcast lookups, no Cartesian
products and no Python evaluation in the batch jobs."""

import pytest

from emporia.plans import demos, dimensions, facts, summaries, traffic
from emporia.sources.changes import shop_changes
from emporia.sources.feeds import read_feed


def before_writing(job):
    """The job without the write of its topic, whose plan is what the tests look at."""
    return getattr(job, "__wrapped__", job)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [facts.fact_payment_success, facts.fact_order_cancel, facts.fact_refund_payment,
                                 dimensions.dim_maintenance, dimensions.order_detail_enriched,
                                 traffic.traffic_log_split, summaries.dws_sku_order, summaries.top_skus_daily,
                                 demos.word_count_running])
def test_no_cartesian_or_python(spark, sf001, job):
    p = plan(before_writing(job)(spark, sf001))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"]:
        assert bad not in p, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(before_writing(facts.fact_cart_add)(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,value:string>" in p


def test_dictionary_lookup_is_broadcast(spark, sf001):
    df = before_writing(facts.fact_comment)(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_order_lines_are_joined_once(spark, sf001):
    lines = facts.order_line_facts(shop_changes(read_feed(spark, sf001, "topic_db"), "shopdb"))
    # One join each for headers, promotions and coupons.
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3
