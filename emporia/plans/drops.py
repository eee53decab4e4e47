"""What the jobs drop on their way from the raw feeds to facts, by source and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE
from emporia.functions.json import is_object
from emporia.operators.audit import DropAudit
from emporia.operators.joins import interval_join
from emporia.plans.facts import LINE_RETENTION_MS
from emporia.plans.routing import fact_rule_changes, with_rule
from emporia.session import materialized
from emporia.sources.changes import distinct_messages, inserts, parse_changes
from emporia.sources.dictionary import code_names
from emporia.sources.feeds import read_feed, read_table
from emporia.sources.logs import is_clean, parse_logs
from emporia.sources.text import reading_parts


def dropped_record_audit(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                         retention_ms: int = LINE_RETENTION_MS) -> DataFrame:
    """Records seen and dropped by each check between the feeds and the facts.

    Feeds are checked message by message, replays included; facts count a
    message once, however often it was replayed.
    """
    audit = DropAudit()

    def run(kept: DataFrame) -> None:
        kept.write.format("noop").mode("overwrite").save()

    def messages(feed: str) -> DataFrame:
        return audit.passing(read_feed(spark, root, feed).select("seq", "value"), feed, "unparseable", ~is_object(F.col("value")))

    logs = parse_logs(messages("topic_log"))
    run(audit.passing(logs, "topic_log", "incomplete", ~F.coalesce(is_clean(logs), F.lit(False))))
    run(audit.passing(reading_parts(read_feed(spark, root, "sensor_feed")), "sensor_feed", "malformed", ~F.col("valid")))

    # The change feed is read and parsed once; each fact then reads the tables it needs.
    changes = materialized(parse_changes(distinct_messages(messages("topic_db"))), "table")
    ruled = with_rule(changes, fact_rule_changes(spark, root)).where("rule is not null")
    run(audit.passing(ruled, "fact_routing", "no_data", ~F.coalesce(F.size("data") > 0, F.lit(False))))

    shop = changes.where(F.col("database") == database)
    codes = code_names(read_table(spark, root, "base_dic"))
    comments = inserts(shop, "comment_info", ["id", "appraise"])
    known = comments.join(F.broadcast(codes.select(F.col(codes.columns[0]).alias("appraise"), F.lit(True).alias("known"))), "appraise", "left")
    run(audit.passing(known, "fact_comment", "unknown_code", F.col("known").isNull()))

    lines = inserts(shop, "order_detail", ["order_id"])
    headers = inserts(shop, "order_info", ["id"]).select(F.col("id").alias("header"), F.col("ts").alias("header_ts"))
    joined = interval_join(lines, headers, [("order_id", "header")], "ts", "header_ts", -retention_ms, retention_ms)
    found = lines.join(joined.select("seq", F.lit(True).alias("found")).distinct(), "seq", "left")
    run(audit.passing(found, "fact_order_detail", "no_header", F.col("found").isNull()))
    return audit.report(spark)
