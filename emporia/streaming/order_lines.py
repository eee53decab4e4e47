"""Live order lines as an upsert fact that ends in the rows of the batch job.

A line, its header, its promotions and its coupons arrive in any order and may
lie in different micro-batches.  They all carry the order's id, so the state is
kept per order: the messages that may still match.  Whenever a line's best
match changes, the line is written again under its id with a version; the
highest version holds.  A version says which messages a row was made from, so
that a repeated or reordered batch never brings an older row back.

State is released by a timer, once the watermark shows that nothing more can
match: two retention times after the order's last message.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emporia import DEFAULT_DATABASE
from emporia.functions.numbers import money
from emporia.plans.facts import LINE_COLUMNS, LINE_RETENTION_MS, ORDER_TABLES
from emporia.session import ship_by_value
from emporia.sinks.topics import JSON_OPTIONS
from emporia.sources.changes import parse_changes
from emporia.sources.feeds import parse_fact_topic

#: Messages later than this are no longer awaited; wide enough for a week's feed with all its late messages.
WATERMARK = "30 days"
VERSION = "struct<line:bigint,header:bigint,promotion:bigint,coupon:bigint>"
_AMOUNTS = ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
_FROM_LINE = ["order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", *_AMOUNTS[1:]]
_TEXTS = [c for c in LINE_COLUMNS if c not in ("id", "ts")]
_OUT = f"id string, {', '.join(f'{c} string' for c in _TEXTS)}, ts long, line long, header long, promotion long, coupon long"


def best_lines(messages: list[list], retention_ms: int) -> dict[str | None, dict]:
    """The row of every line id from one order's ``[seq, ts, table, data]`` messages; the largest ``seq`` wins."""
    of = {t: sorted((m for m in messages if m[2] == t), key=lambda m: m[0]) for t in ORDER_TABLES}

    def last(table: str, line: list, fits=lambda data: True) -> list | None:
        near = [m for m in of[table] if abs(m[1] - line[1]) <= retention_ms and fits(m[3])]
        return near[-1] if near else None

    rows = {}
    for line in of["order_detail"]:
        name, header = line[3].get("id"), last("order_info", line)
        if header is None:
            continue
        promotion, coupon = (last(t, line, lambda x: name is not None and x.get("order_detail_id") == name)
                             for t in ("order_detail_activity", "order_detail_coupon"))
        row = {c: line[3].get(c) for c in _FROM_LINE} | {c: header[3].get(c) for c in ("user_id", "province_id")}
        row |= {c: promotion and promotion[3].get(c) for c in ("activity_id", "activity_rule_id")}
        rows[name] = row | {"id": name, "coupon_id": coupon and coupon[3].get("coupon_id"), "ts": line[1], "line": line[0],
                            "header": header[0], "promotion": promotion[0] if promotion else -1, "coupon": coupon[0] if coupon else -1}
    return rows


def order_line_upserts(feed: DataFrame, database: str = DEFAULT_DATABASE, retention_ms: int = LINE_RETENTION_MS,
                       watermark: str = WATERMARK) -> DataFrame:
    """Order lines of a streaming change feed, written again whenever a better match arrives.

    Returns the columns of the batch fact and ``version``.  Replayed messages
    count once, at their first ``seq``.  Lines without a header yield nothing;
    those without a promotion or coupon have NULLs there until one arrives.
    """
    changes = parse_changes(feed.select("seq", "value", F.md5(F.col("value").cast("binary")).alias("message")), keep=["message"])
    wanted = changes.where((F.col("database") == database) & (F.col("type") == "insert") & F.col("table").isin(ORDER_TABLES))
    order = F.when(F.col("table") == "order_info", F.col("data")["id"]).otherwise(F.col("data")["order_id"])
    # Orders are small: most of their cost is converting columns for Python and back, so one text passes each way.
    text = F.to_json(F.struct("message", "seq", "ts", "table", "data"), JSON_OPTIONS)
    keyed = wanted.select(order.alias("key"), "event_time", text.alias("change")).where("key is not null and event_time is not null")

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        held = json.loads(state.get[0]) if state.exists else {}
        before = best_lines(list(held.values()), retention_ms)
        for batch in batches:
            for message, seq, ts, table, data in (json.loads(change).values() for change in batch["change"]):
                if message not in held or seq < held[message][0]:
                    held[message] = [seq, ts, table, data]
        state.update((json.dumps(held),))
        last = max(m[1] for m in held.values()) + 2 * retention_ms
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs() + 1))
        changed = [row for name, row in best_lines(list(held.values()), retention_ms).items() if row != before.get(name)]
        if changed:
            yield pd.DataFrame({"value": [json.dumps(row) for row in changed]})

    rows = keyed.withWatermark("event_time", watermark).groupBy("key").applyInPandasWithState(
        follow, "value string", "messages string", "update", GroupStateTimeout.EventTimeTimeout)
    return parse_fact_topic(rows, _OUT).select(*(money(F.col(c)).alias(c) if c in _AMOUNTS else c for c in LINE_COLUMNS),
                                               F.struct("line", "header", "promotion", "coupon").alias("version"))


ship_by_value(__name__)
