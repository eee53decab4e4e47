"""Trade and interaction facts from the business-database change feed.

Each job selects the changes it needs, joins them on business keys within the
event-time bounds the warehouse uses, decodes codes through the dictionary and
returns fact rows.  Amounts become exact ``DECIMAL(16,2)``; ids and codes stay
text exactly as the row images carry them.

Retention bounds (5 s between an order line and its header, promotion and
coupon; 1,805 s for cancellations; the payment window) are symmetric or
explicit event-time ranges, so results do not depend on replay speed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE, DEFAULT_ZONE
from emporia.functions.calendar import DATETIME, day_of_text, local_text
from emporia.functions.numbers import MONEY, int_value, money, numeric_delta
from emporia.operators.joins import interval_join
from emporia.sinks.topics import written_to
from emporia.sources.changes import inserts, shop_changes, transitions
from emporia.sources.dictionary import code_names, decode
from emporia.session import materialized
from emporia.sources.feeds import read_feed, read_table

ORDER_TABLES = ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"]
LINE_RETENTION_MS = 5_000
CANCEL_RETENTION_MS = 1_805_000
REFUND_RETENTION_MS = 5_000
# Payment window around the order line: (lower, upper) offsets in ms.
PAYMENT_WINDOW_MS = (-5_000, 900_000)
# The window exactly as the original payment job wrote it.
PAYMENT_WINDOW_LITERAL_MS = (-900_000, 5_000)

ORDER_UNPAID, ORDER_CANCELLED, ORDER_REFUNDING, ORDER_REFUNDED = "1001", "1003", "1005", "1006"
PAYMENT_PAID = "1602"
REFUND_APPROVED = "0705"
REFUND_PAYMENT_PAID = "1602"

LINE_COLUMNS = ["id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id",
                "coupon_id", "sku_name", "order_price", "sku_num", "create_time", "split_total_amount",
                "split_activity_amount", "split_coupon_amount", "ts"]


# ---------------------------------------------------------------- cart adds

def cart_add_facts(changes: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Cart inserts, and updates that raise ``sku_num`` (by the increase).

    Both numbers are read as integers; a message whose needed values are not
    integers yields nothing.  Columns in ``keep`` are carried along.
    """
    cart = changes.where(F.col("table") == "cart_info")
    new = int_value(F.col("data").getItem("sku_num"), "bigint")
    old_text = F.col("old").getItem("sku_num")
    old = int_value(old_text, "bigint")
    is_insert = F.col("type") == "insert"
    is_increase = (F.col("type") == "update") & old_text.isNotNull() & (new > old)
    sku_num = F.when(is_insert | is_increase, numeric_delta(is_insert, new, old)).try_cast("int")
    return (cart.where(is_insert | is_increase)
            .select("seq",
                    F.col("data").getItem("id").alias("id"),
                    F.col("data").getItem("user_id").alias("user_id"),
                    F.col("data").getItem("sku_id").alias("sku_id"),
                    sku_num.alias("sku_num"),
                    "ts", *keep)
            .where(F.col("sku_num").isNotNull()))


@written_to("cart-added")
def fact_cart_add(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Items added to carts: each cart insert and each quantity increase."""
    raw = read_feed(spark, root, "topic_db")
    return cart_add_facts(shop_changes(raw, database, ["cart_info"]))


# ---------------------------------------------------------------- comments

def processing_time_text(zone: str, clock: Column | None = None) -> Column:
    clock = clock if clock is not None else F.current_timestamp()
    return local_text(F.unix_millis(clock), zone, DATETIME)


def comment_facts(changes: DataFrame, names: DataFrame, zone: str = DEFAULT_ZONE,
                  clock: Column | None = None) -> DataFrame:
    """New comments whose rating code is in the dictionary, with its name."""
    cols = ["id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise", "comment_txt",
            "create_time"]
    rows = inserts(changes, "comment_info", cols)
    rows = decode(rows, "appraise", names, "appraise_name", "inner")
    return rows.select("seq", "id", "user_id", "nick_name", "sku_id", "spu_id", "order_id",
                       F.col("appraise").alias("appraise_code"), "appraise_name", "comment_txt",
                       "create_time", processing_time_text(zone, clock).alias("operate_time"), "ts")


@written_to("product-commented")
def fact_comment(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """New product comments with the rating code decoded."""
    changes = shop_changes(read_feed(spark, root, "topic_db"), database, ["comment_info"])
    return comment_facts(changes, code_names(read_table(spark, root, "base_dic")), zone)


# ---------------------------------------------------------------- order lines

def order_line_facts(changes: DataFrame, retention_ms: int = LINE_RETENTION_MS) -> DataFrame:
    """Order lines with header, promotion and coupon: one row per line id.

    A line joins its order header within ``retention_ms``; promotions and
    coupons join on ``order_detail_id`` within the same bound and may be
    absent.  Where several match, the latest (largest ``seq``) wins, as an
    upsert keyed by line id would leave it.

    Each step reduces back to one row per line before the next join, so
    several promotions times several coupons never multiply.
    """
    lines = inserts(changes, "order_detail",
                    ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
                     "split_total_amount", "split_activity_amount", "split_coupon_amount"])
    lines = lines.withColumnRenamed("seq", "l_seq")
    headers = inserts(changes, "order_info", ["id", "user_id", "province_id"]).select(
        F.col("id").alias("h_order_id"), F.col("seq").alias("h_seq"), F.col("ts").alias("h_ts"),
        "user_id", "province_id")
    joined = interval_join(lines, headers, [("order_id", "h_order_id")], "ts", "h_ts",
                           -retention_ms, retention_ms)
    line_cols = ["order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
                 "split_total_amount", "split_activity_amount", "split_coupon_amount", "ts",
                 "user_id", "province_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in line_cols]), F.struct("l_seq", "h_seq"))
    base = joined.groupBy("id").agg(best.alias("l")).select("id", F.col("l.ts").alias("line_ts"), "l")

    promos = inserts(changes, "order_detail_activity", ["order_detail_id", "activity_id", "activity_rule_id"])
    coupons = inserts(changes, "order_detail_coupon", ["order_detail_id", "coupon_id"])
    out = _attached(base, promos, ["activity_id", "activity_rule_id"], retention_ms)
    out = _attached(out, coupons, ["coupon_id"], retention_ms).select("*", "l.*")
    return out.select(
        "id", "order_id", "sku_id", "user_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
        "sku_name", money(F.col("order_price")).alias("order_price"), "sku_num", "create_time",
        money(F.col("split_total_amount")).alias("split_total_amount"),
        money(F.col("split_activity_amount")).alias("split_activity_amount"),
        money(F.col("split_coupon_amount")).alias("split_coupon_amount"), "ts")


def _attached(lines: DataFrame, extras: DataFrame, columns: list[str], retention_ms: int) -> DataFrame:
    """``lines``, unique by ``id``, with ``columns`` of the latest ``extras`` row for each within ``retention_ms``.

    The lines go through the join themselves, so what made them runs once.
    """
    extras = extras.withColumnRenamed("seq", "x_seq").withColumnRenamed("ts", "x_ts")
    matched = interval_join(lines, extras, [("id", "order_detail_id")], "line_ts", "x_ts", -retention_ms, retention_ms, "left")
    kept = [F.first(c).alias(c) for c in lines.columns if c != "id"]
    pick = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("x_seq"))
    return matched.groupBy("id").agg(*kept, pick.alias("x")).select("*", "x.*").drop("x")


@written_to("order-lines", key=["id"])
def fact_order_detail(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Order lines with header, promotion and coupon, keyed by line id."""
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database, ORDER_TABLES), "table")
    return order_line_facts(changes)


# ---------------------------------------------------------------- cancellations

def cancel_facts(changes: DataFrame, lines: DataFrame, retention_ms: int = CANCEL_RETENTION_MS) -> DataFrame:
    """Lines of orders cancelled while unpaid (1001 -> 1003), within ``retention_ms``.

    ``split_original_amount`` is never written by the order-line fact, so it
    stays NULL here.
    """
    cancels = transitions(changes, "order_info", "order_status", ORDER_CANCELLED, ORDER_UNPAID).select(
        F.col("data").getItem("id").alias("c_order_id"),
        F.col("data").getItem("operate_time").alias("cancel_time"),
        F.col("ts").alias("c_ts"), F.col("seq").alias("c_seq"))
    lines = lines.withColumnRenamed("ts", "l_ts")
    joined = interval_join(lines, cancels, [("order_id", "c_order_id")], "l_ts", "c_ts",
                           -retention_ms, retention_ms)
    return joined.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id", "activity_rule_id",
        "coupon_id", day_of_text(F.col("cancel_time")).alias("date_id"), "cancel_time", "sku_num",
        F.lit(None).cast(MONEY).alias("split_original_amount"), "split_activity_amount",
        "split_coupon_amount", "split_total_amount", F.col("c_ts").alias("ts"), F.col("c_seq").alias("seq"))


@written_to("order-lines-cancelled")
def fact_order_cancel(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Lines of orders cancelled while unpaid, within the retention window."""
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database, ORDER_TABLES), "table")
    return cancel_facts(changes, order_line_facts(changes))


# ---------------------------------------------------------------- payments

def payment_facts(changes: DataFrame, lines: DataFrame, names: DataFrame,
                  window_ms: tuple[int, int] = PAYMENT_WINDOW_MS) -> DataFrame:
    """Paid order lines: one row per line id with a payment in ``window_ms``.

    A payment matches a line of its order when its ``ts`` lies within
    ``[line ts + window_ms[0], line ts + window_ms[1]]``; the latest payment
    wins.  The payment method is decoded, NULL when unknown.
    """
    payments = transitions(changes, "payment_info", "payment_status", PAYMENT_PAID).select(
        F.col("data").getItem("order_id").alias("p_order_id"),
        F.col("data").getItem("user_id").alias("p_user_id"),
        F.col("data").getItem("payment_type").alias("payment_type_code"),
        F.col("data").getItem("callback_time").alias("payment_time"),
        F.col("ts").alias("p_ts"), F.col("seq").alias("p_seq"))
    lines = lines.withColumnRenamed("ts", "l_ts").drop("user_id")
    joined = interval_join(lines, payments, [("order_id", "p_order_id")], "l_ts", "p_ts", *window_ms)
    keep = ["sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id", "sku_name", "order_price",
            "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount", "p_user_id",
            "payment_type_code", "payment_time", "p_ts"]
    # Lines are unique by id and each has one order, so grouping by
    # (order_id, id) keeps the join's partitioning: no second shuffle.
    best = joined.groupBy("order_id", "id").agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("p_seq")).alias("b")).select("order_id", "id", "b.*")
    best = decode(best, "payment_type_code", names, "payment_type_name", "left")
    return best.select(
        "id", "order_id", F.col("p_user_id").alias("user_id"), "payment_type_code", "payment_type_name",
        "payment_time", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id", "sku_name",
        "order_price", "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount",
        F.col("p_ts").alias("ts"))


@written_to("order-lines-paid", key=["id"])
def fact_payment_success(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                         window_ms: tuple[int, int] = PAYMENT_WINDOW_MS) -> DataFrame:
    """Lines of successfully paid orders with the payment method decoded."""
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database,
                                        ORDER_TABLES + ["payment_info"]), "table")
    names = code_names(read_table(spark, root, "base_dic"))
    return payment_facts(changes, order_line_facts(changes), names, window_ms)


def fact_payment_success_literal_window(spark: SparkSession, root: str,
                                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """The payment fact with the window as originally written: 15 min before
    the order line to 5 s after it."""
    return fact_payment_success(spark, root, database, PAYMENT_WINDOW_LITERAL_MS)


# ---------------------------------------------------------------- refunds

def refund_facts(changes: DataFrame, names: DataFrame, retention_ms: int = REFUND_RETENTION_MS) -> DataFrame:
    """Refund requests joined to their order's move to 1005 within
    ``retention_ms``; refund type and reason decoded (unknown codes drop)."""
    refunds = inserts(changes, "order_refund_info",
                      ["id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
                       "refund_reason_type", "refund_reason_txt", "create_time"])
    status = transitions(changes, "order_info", "order_status", ORDER_REFUNDING).select(
        F.col("data").getItem("id").alias("s_order_id"),
        F.col("data").getItem("province_id").alias("province_id"),
        F.col("ts").alias("s_ts"))
    joined = interval_join(refunds, status, [("order_id", "s_order_id")], "ts", "s_ts",
                           -retention_ms, retention_ms)
    joined = decode(joined, "refund_type", names, "refund_type_name", "inner")
    joined = decode(joined, "refund_reason_type", names, "refund_reason_type_name", "inner")
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id", day_of_text(F.col("create_time")).alias("date_id"),
        "create_time", F.col("refund_type").alias("refund_type_code"), "refund_type_name",
        F.col("refund_reason_type").alias("refund_reason_type_code"), "refund_reason_type_name",
        "refund_reason_txt", "refund_num", money(F.col("refund_amount")).alias("refund_amount"), "ts")


@written_to("refunds-requested")
def fact_order_refund(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Refund requests with the order's province and the refund type and reason decoded."""
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database,
                                        ["order_refund_info", "order_info"]), "table")
    return refund_facts(changes, code_names(read_table(spark, root, "base_dic")))


def refund_payment_facts(changes: DataFrame, names: DataFrame) -> DataFrame:
    """Refunds paid out: a refund payment (-> 1602) that meets an approval
    (-> 0705) of the same order and sku and the order's refund completion
    (-> 1006), at any time distance; payment type decoded (unknown drops)."""
    paid = transitions(changes, "refund_payment", "refund_status", REFUND_PAYMENT_PAID).select(
        F.col("data").getItem("id").alias("id"),
        F.col("data").getItem("order_id").alias("order_id"),
        F.col("data").getItem("sku_id").alias("sku_id"),
        F.col("data").getItem("payment_type").alias("payment_type_code"),
        F.col("data").getItem("callback_time").alias("callback_time"),
        F.col("data").getItem("total_amount").alias("total_amount"), "ts")
    approved = transitions(changes, "order_refund_info", "refund_status", REFUND_APPROVED).select(
        F.col("data").getItem("order_id").alias("order_id"),
        F.col("data").getItem("sku_id").alias("sku_id"),
        F.col("data").getItem("refund_num").alias("refund_num"))
    done = transitions(changes, "order_info", "order_status", ORDER_REFUNDED).select(
        F.col("data").getItem("id").alias("order_id"),
        F.col("data").getItem("user_id").alias("user_id"),
        F.col("data").getItem("province_id").alias("province_id"))
    paid = decode(paid, "payment_type_code", names, "payment_type_name", "inner")
    joined = paid.join(approved, ["order_id", "sku_id"]).join(done, ["order_id"])
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code", "payment_type_name",
        day_of_text(F.col("callback_time")).alias("date_id"), "callback_time", "refund_num",
        money(F.col("total_amount")).alias("refund_amount"), "ts")


@written_to("refunds-paid")
def fact_refund_payment(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Refunds paid out, confirmed by three status changes."""
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database,
                                        ["refund_payment", "order_refund_info", "order_info"]), "table")
    return refund_payment_facts(changes, code_names(read_table(spark, root, "base_dic")))
