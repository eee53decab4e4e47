"""Daily summaries over the traffic records and trade facts.

Distinct counts are exact (``count_distinct``) unless the job is explicitly
approximate; "first-time" counts compare each user's earliest date over all
rows with the day.  Money sums are exact ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia import DEFAULT_DATABASE, DEFAULT_ZONE
from emporia.functions.calendar import local_date
from emporia.functions.numbers import SUM_MONEY
from emporia.plans import facts, traffic
from emporia.plans.dimensions import dim_maintenance, dimension_cells, enrich_lines
from emporia.session import materialized
from emporia.sources.changes import shop_changes
from emporia.sources.feeds import read_feed
from emporia.sources.logs import clean_logs

TOP_SKUS = 10
# Unicode white space (Java's (?U)\s) plus the ASCII separators \x1c-\x1f.
_SPACE = r"(?U)[\s\x{1c}-\x{1f}]"


def page_views(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, repaired: bool = True) -> DataFrame:
    """Page view records with ``view_date``.  Without ``repaired`` the
    visitor-flag join is skipped (for summaries that do not read it)."""
    if repaired:
        logs = traffic.repaired_logs(spark, root, zone)
    else:
        logs = clean_logs(read_feed(spark, root, "topic_log")).withColumn("is_new", F.col("common").getItem("is_new"))
    pages = traffic.page_records(logs)
    return pages.withColumn("view_date", local_date(F.col("ts"), zone))


def normalised_keyword(item: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case."""
    collapsed = F.regexp_replace(item, _SPACE + "+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.lower(trimmed)


def keyword_views(pages: DataFrame) -> DataFrame:
    kw = normalised_keyword(F.col("item"))
    return (pages.where(F.col("item_type") == "keyword").select("view_date", kw.alias("keyword"))
            .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
            .groupBy("view_date", "keyword").agg(F.count("*").alias("views")))


def dws_keyword_page_view(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily search-result page views per normalised keyword."""
    return keyword_views(page_views(spark, root, zone, repaired=False))


def channel_traffic(pages: DataFrame) -> DataFrame:
    return pages.groupBy("view_date", "vc", "ch", "ar", "is_new").agg(
        F.count_distinct("mid").alias("uv_ct"),
        F.count(F.when(F.col("last_page_id").isNull(), 1)).alias("sv_ct"),
        F.count("*").alias("pv_ct"),
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"))


def dws_traffic_channel(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily visitors, sessions, page views and dwell time by version, channel,
    area and new-visitor flag."""
    return channel_traffic(page_views(spark, root, zone))


def home_detail_uv(pages: DataFrame) -> DataFrame:
    pages = pages.where(F.col("page_id").isin("home", "good_detail"))
    return pages.groupBy("view_date").agg(
        F.count_distinct(F.when(F.col("page_id") == "home", F.col("mid"))).alias("home_uv"),
        F.count_distinct(F.when(F.col("page_id") == "good_detail", F.col("mid"))).alias("detail_uv"))


def dws_home_detail_uv(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily unique visitors of the home page and of product detail pages."""
    return home_detail_uv(page_views(spark, root, zone, repaired=False))


def login_activity(pages: DataFrame, absence_days: int = 8) -> DataFrame:
    """Active users per day and those back after ``absence_days`` or more.

    The window runs over distinct ``(uid, day)`` pairs: at most one row per
    user per calendar day, however many logs a user sends.
    """
    active = pages.where(F.col("uid").isNotNull()).select("uid", "view_date").distinct()
    prev = F.lag("view_date").over(Window.partitionBy("uid").orderBy("view_date"))
    active = active.withColumn("prev", prev)
    back = F.datediff(F.to_date("view_date"), F.to_date("prev")) >= absence_days
    return active.groupBy("view_date").agg(F.count("*").alias("uu_ct"),
                                           F.count(F.when(back, 1)).alias("back_ct"))


def dws_user_login(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily active logged-in users and users returning after a week or more away."""
    return login_activity(page_views(spark, root, zone, repaired=False))


def daily_users(rows: DataFrame, date_col: str, uu: str, new: str) -> DataFrame:
    """Per day: distinct users, and those whose first day it is.

    Rows without a user count for their day, which may so have no users.
    """
    pairs = rows.select("user_id", date_col).distinct()
    first = pairs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(date_col).alias("__first"))
    counted = pairs.join(first, "user_id", "left")
    return counted.groupBy(date_col).agg(
        F.count("user_id").alias(uu), F.count(F.when(F.col(date_col) == F.col("__first"), 1)).alias(new))


def _dated(rows: DataFrame, name: str, zone: str) -> DataFrame:
    return rows.withColumn(name, local_date(F.col("ts"), zone))


def dws_cart_add_uu(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily unique users adding to carts, and first-time ones."""
    rows = _dated(facts.fact_cart_add(spark, root, database), "cart_date", zone)
    return daily_users(rows, "cart_date", "cart_add_uu", "new_cart_uu")


def dws_payment_success(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily unique paying users and first-time payers."""
    rows = _dated(facts.fact_payment_success(spark, root, database), "pay_date", zone)
    return daily_users(rows, "pay_date", "payment_uu", "new_payer_ct")


def dws_order_users(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily unique ordering users and first-time ordering users."""
    rows = _dated(facts.fact_order_detail(spark, root, database), "order_date", zone)
    return daily_users(rows, "order_date", "order_uu", "new_order_uu")


def _enriched_lines(spark: SparkSession, root: str, database: str, zone: str) -> DataFrame:
    changes = materialized(shop_changes(read_feed(spark, root, "topic_db"), database, facts.ORDER_TABLES), "table")
    lines = facts.order_line_facts(changes).withColumnRenamed("sku_name", "line_sku_name")
    enriched = enrich_lines(lines, dim_maintenance(spark, root, database))
    return _dated(enriched, "order_date", zone)


def _money_sum(c: Column) -> Column:
    return F.sum(F.coalesce(c.cast(SUM_MONEY), F.lit(0).cast(SUM_MONEY))).cast(SUM_MONEY)


def sku_orders(lines: DataFrame) -> DataFrame:
    original = F.col("order_price") * F.col("sku_num").try_cast("decimal(18,0)")
    return lines.groupBy("order_date", "sku_id").agg(
        F.any_value("sku_name").alias("sku_name"), F.any_value("spu_id").alias("spu_id"),
        F.any_value("tm_id").alias("tm_id"), F.any_value("category3_id").alias("category3_id"),
        F.count_distinct("order_id").alias("order_ct"),
        _money_sum(original).alias("original_amount"),
        _money_sum(F.col("split_activity_amount")).alias("activity_amount"),
        _money_sum(F.col("split_coupon_amount")).alias("coupon_amount"),
        _money_sum(F.col("split_total_amount")).alias("total_amount"))


def dws_sku_order(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily orders and amounts per product with its dimension attributes."""
    return sku_orders(_enriched_lines(spark, root, database, zone))


def province_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_date", "province_id").agg(
        F.any_value("province_name").alias("province_name"),
        F.count_distinct("order_id").alias("order_ct"),
        _money_sum(F.col("split_total_amount")).alias("order_amount"))


def dws_province_order(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily orders and order amount per province with its name."""
    return province_orders(_enriched_lines(spark, root, database, zone))


def refunds_by_user_tm_category(refunds: DataFrame, dims: DataFrame) -> DataFrame:
    sku = dimension_cells(dims, "dim_sku_info", ["tm_id", "category3_id"], "__sku")
    joined = refunds.join(sku, F.col("sku_id") == F.col("__sku"), "left")
    return joined.groupBy("date_id", "user_id", "tm_id", "category3_id").agg(
        F.count_distinct("order_id").alias("refund_ct"),
        F.sum(F.col("refund_amount").cast(SUM_MONEY)).cast(SUM_MONEY).alias("refund_amount"))


def dws_refund_user_tm_category(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Daily refund requests per user, trademark and product category."""
    refunds = facts.fact_order_refund(spark, root, database)
    return refunds_by_user_tm_category(refunds, dim_maintenance(spark, root, database))


def top_viewed_skus(pages: DataFrame, k: int = TOP_SKUS, spread: int = 64) -> DataFrame:
    """The ``k`` most viewed skus per day (ties by sku id text).

    Two-stage top-k: each day's skus are first cut to ``k`` per hash bucket of
    the sku id, so the final per-day ranking sees at most ``spread * k`` rows
    however many products a day has.
    """
    views = (pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")
                         & F.col("item").isNotNull())
             .groupBy("view_date", F.col("item").alias("sku_id")).agg(F.count("*").alias("views")))
    order = [F.col("views").desc(), F.col("sku_id").asc()]
    bucket = F.pmod(F.xxhash64("sku_id"), F.lit(spread))
    local = (views.withColumn("__b", bucket)
             .withColumn("__r", F.row_number().over(Window.partitionBy("view_date", "__b").orderBy(*order)))
             .where(F.col("__r") <= k))
    ranked = local.withColumn("rnk", F.row_number().over(Window.partitionBy("view_date").orderBy(*order)))
    return ranked.where(F.col("rnk") <= k).select("view_date", F.col("rnk").cast("int"), "sku_id", "views")


def top_skus_daily(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The ten most viewed products per day by product detail page views."""
    return top_viewed_skus(page_views(spark, root, zone, repaired=False))


def approx_device_uv(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    return pages.groupBy("view_date", "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("approx_uv"))


def approx_daily_device_uv(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Approximate daily unique devices per channel (HyperLogLog++)."""
    return approx_device_uv(page_views(spark, root, zone, repaired=False))


def payment_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    amount = F.col("split_total_amount").cast("double")
    return rows.groupBy("pay_date").agg(
        F.count("*").alias("lines"),
        F.percentile_approx(amount, 0.5, accuracy).alias("p50"),
        F.percentile_approx(amount, 0.95, accuracy).alias("p95"))


def approx_payment_quantiles(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """Approximate daily median and 95th percentile of paid line amounts."""
    rows = _dated(facts.fact_payment_success(spark, root, database), "pay_date", zone)
    return payment_quantiles(rows)


def retention_cohorts(users: DataFrame, views: DataFrame) -> DataFrame:
    """Of the users registered on a date, how many view pages on each date from then on.

    ``users(id, register_date)`` count on their earliest date; ``views(uid,
    view_date)`` may repeat.  Every date with a page view has a row, also if no
    one of the cohort came.
    """
    joined = (users.where(F.col("id").isNotNull() & F.col("register_date").isNotNull())
              .groupBy("id").agg(F.min("register_date").alias("register_date")))
    visits = views.select(F.col("uid").alias("id"), "view_date").distinct()
    active = (joined.join(visits, "id").where(F.col("view_date") >= F.col("register_date"))
              .groupBy("register_date", "view_date").agg(F.count("*").alias("active_ct")))
    days = views.where(F.col("view_date").isNotNull()).select("view_date").distinct()
    last = days.agg(F.max("view_date")).first()[0]
    following = F.sequence(F.to_date("register_date"), F.to_date(F.lit(last))).cast("array<string>")
    cohorts = (joined.groupBy("register_date").agg(F.count("*").alias("register_ct")).where(F.col("register_date") <= F.lit(last))
               .withColumn("view_date", F.explode(following)))
    return (cohorts.join(days, "view_date").join(active, ["register_date", "view_date"], "left")
            .select("register_date", "view_date", "register_ct", F.coalesce("active_ct", F.lit(0)).alias("active_ct")))


def user_retention_cohorts(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """How many newly registered users come back on each following day."""
    changes = shop_changes(read_feed(spark, root, "topic_db"), database, ["user_info"])
    users = changes.where(F.col("type") == "insert").select(
        F.col("data").getItem("id").alias("id"), local_date(F.col("ts"), zone).alias("register_date"))
    return retention_cohorts(users, page_views(spark, root, zone, repaired=False))
