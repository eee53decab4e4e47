"""Traffic jobs: clean app logs, repair the new-visitor flag and split logs
into page, start, error, display and action records.

One log yields at most one start or page record, one error record, and one
record per display and action element.  A start log yields no page, display
or action records.  Page records drop their error, display and action parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import DEFAULT_ZONE
from emporia.functions.calendar import DATE, DATE_KEY, DATETIME, local_text, prev_day
from emporia.functions.numbers import int_value
from emporia.operators.visitor import repair_visitor_flag
from emporia.sinks.topics import written_to
from emporia.sources.feeds import read_feed
from emporia.sources.logs import arrived_logs, clean_logs

LOG_TYPES = ["page", "start", "err", "display", "action"]


def _common(name: str):
    return F.col("common").getItem(name)


def with_repaired_flag(logs: DataFrame, zone: str = DEFAULT_ZONE, arrivals: DataFrame | None = None) -> DataFrame:
    """Clean logs plus ``mid``, ``is_new_raw`` and the repaired ``is_new``.

    First days come from ``arrivals``: the same logs, where replays may repeat.
    """
    def flagged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("mid", _common("mid")).withColumn("is_new_raw", _common("is_new"))

    return repair_visitor_flag(flagged(logs), zone, flagged(logs if arrivals is None else arrivals))


def page_logs(logs: DataFrame) -> DataFrame:
    """Clean logs that have a page and no start."""
    return logs.where(F.col("page").isNotNull() & F.col("start").isNull())


def page_records(logs: DataFrame) -> DataFrame:
    """Page view records (``logs`` must carry the repaired ``is_new``)."""
    p = F.col("page")
    return page_logs(logs).select(
        "seq", _common("mid").alias("mid"), _common("uid").alias("uid"), _common("ch").alias("ch"),
        _common("ar").alias("ar"), _common("vc").alias("vc"), "is_new", _common("sid").alias("sid"),
        p.getItem("page_id").alias("page_id"), p.getItem("last_page_id").alias("last_page_id"),
        p.getItem("item").alias("item"), p.getItem("item_type").alias("item_type"),
        int_value(p.getItem("during_time"), "bigint").alias("during_time"), "ts")


def start_records(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    s = F.col("start")
    return logs.where(s.isNotNull()).select(
        "seq", s.getItem("entry").alias("entry"),
        *[int_value(s.getItem(k), "bigint").alias(k)
          for k in ["loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]], *keep)


def error_records(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    e = F.col("err")
    return logs.where(e.isNotNull()).select(
        "seq", int_value(e.getItem("error_code"), "bigint").alias("error_code"), e.getItem("msg").alias("msg"), *keep)


def display_records(logs: DataFrame) -> DataFrame:
    p = F.col("page")
    exploded = page_logs(logs).select("*", F.posexplode("displays").alias("pos", "d"))
    d = F.col("d")
    return exploded.select(
        "seq", "pos", _common("mid").alias("mid"), _common("uid").alias("uid"), _common("ch").alias("ch"),
        _common("ar").alias("ar"), _common("vc").alias("vc"), "is_new",
        p.getItem("page_id").alias("page_id"), p.getItem("last_page_id").alias("last_page_id"), "ts",
        d.getItem("item").alias("item"), d.getItem("item_type").alias("item_type"),
        int_value(d.getItem("pos_id"), "bigint").alias("pos_id"),
        int_value(d.getItem("pos_seq"), "bigint").alias("pos_seq"))


def action_records(logs: DataFrame) -> DataFrame:
    """Action records; the log's ``ts`` replaces the action's own."""
    exploded = page_logs(logs).select("*", F.posexplode("actions").alias("pos", "a"))
    a = F.col("a")
    return exploded.select(
        "seq", "pos", _common("mid").alias("mid"), _common("uid").alias("uid"), "is_new",
        F.col("page").getItem("page_id").alias("page_id"), "ts",
        a.getItem("action_id").alias("action_id"), a.getItem("item").alias("item"),
        a.getItem("item_type").alias("item_type"))


RECORD_TYPE = "struct<log_type:string,pos:int,item:string,action_id:string,error_code:bigint,full:boolean>"


def record_array():
    """Per log, the array of its split records as tagged structs.

    ``full`` marks page, display and action records, which carry the log's
    device, flag, time and page; error and start records carry only their
    key and error code.
    """
    p = F.col("page")
    is_page = p.isNotNull() & F.col("start").isNull()
    no_code = F.lit(None).cast("bigint")
    none = F.lit(None).cast("string")
    maps = "array<map<string,string>>"

    def one(kind, pos, item, action_id, error_code, full):
        return F.struct(F.lit(kind).alias("log_type"), pos.cast("int").alias("pos"), item.alias("item"),
                        action_id.alias("action_id"), error_code.alias("error_code"), F.lit(full).alias("full"))

    err = F.when(F.col("err").isNotNull(), F.array(one(
        "err", F.lit(0), none, none, int_value(F.col("err").getItem("error_code"), "bigint"), False)))
    start = F.when(F.col("start").isNotNull(), F.array(one("start", F.lit(0), none, none, no_code, False)))
    page = F.when(is_page, F.array(one("page", F.lit(0), p.getItem("item"), p.getItem("action_id"), no_code, True)))
    displays = F.when(is_page, F.transform(
        F.coalesce("displays", F.array().cast(maps)),
        lambda d, i: one("display", i, d.getItem("item"), d.getItem("action_id"), no_code, True)))
    actions = F.when(is_page, F.transform(
        F.coalesce("actions", F.array().cast(maps)),
        lambda a, i: one("action", i, a.getItem("item"), a.getItem("action_id"), no_code, True)))
    empty = F.array().cast(f"array<{RECORD_TYPE}>")
    return F.concat(*[F.coalesce(x, empty) for x in (err, start, page, displays, actions)])


def explode_records(df: DataFrame, records: str = "r") -> DataFrame:
    """Flatten ``(seq, mid, is_new, ts, page_id, <records>)`` to split rows."""
    out = df.select("seq", "mid", "is_new", "ts", "page_id", F.explode(records).alias("__r"))
    full = F.col("__r.full")
    return out.select(
        "__r.log_type", "seq", "__r.pos",
        F.when(full, F.col("mid")).alias("mid"), F.when(full, F.col("is_new")).alias("is_new"),
        F.when(full, F.col("ts")).alias("ts"), F.when(full, F.col("page_id")).alias("page_id"),
        "__r.item", "__r.action_id", "__r.error_code")


def split_records(logs: DataFrame) -> DataFrame:
    """All five record kinds in one narrow table keyed by ``(log_type, seq, pos)``.

    One pass over the logs: each log expands to its records through a single
    ``explode`` of an array of tagged structs, so no branch rescans the input.
    """
    logs = logs.select("seq", "mid", "is_new", "ts", F.col("page").getItem("page_id").alias("page_id"),
                       record_array().alias("r"))
    return explode_records(logs)


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return clean_logs(read_feed(spark, root, "topic_log"))


def repaired_logs(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The landed clean logs with the new-visitor flag repaired."""
    # A replay repeats its text later, so it never changes a first day: no need to drop replays for that.
    return with_repaired_flag(_logs(spark, root), zone, arrived_logs(read_feed(spark, root, "topic_log")))


def visitor_flag_repair(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every clean log with its raw and repaired new-visitor flag."""
    logs = repaired_logs(spark, root, zone)
    return logs.select("seq", "mid", "ts", "is_new_raw", "is_new")


@written_to("page-views")
def traffic_page_log(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Page view records: clean page logs without error, display and action parts."""
    return page_records(repaired_logs(spark, root, zone))


@written_to("app-starts")
def traffic_start_log(spark: SparkSession, root: str) -> DataFrame:
    """App start records."""
    return start_records(_logs(spark, root))


@written_to("app-errors")
def traffic_err_log(spark: SparkSession, root: str) -> DataFrame:
    """Error records of clean start and page logs."""
    return error_records(_logs(spark, root))


@written_to("exposures")
def traffic_display_log(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Exposure records: one per display element of clean page logs."""
    return display_records(repaired_logs(spark, root, zone))


@written_to("user-actions")
def traffic_action_log(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """User action records stamped with the log's time."""
    return action_records(repaired_logs(spark, root, zone))


@written_to("log-records")
def traffic_log_split(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """All five record kinds of the log split in one table."""
    return split_records(repaired_logs(spark, root, zone))


def calendar_columns(logs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    ts = F.col("ts")
    return logs.select("seq", "ts", local_text(ts, zone, DATE).alias("log_date"),
                       local_text(ts, zone, DATETIME).alias("log_datetime"),
                       local_text(ts, zone, DATE_KEY).alias("date_key"), prev_day(ts, zone).alias("prev_date"))


def log_calendar_columns(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Calendar columns of each clean log's time at the shop's zone."""
    return calendar_columns(_logs(spark, root), zone)


def sessions(logs: DataFrame) -> DataFrame:
    """Visit sessions per ``(mid, sid)`` of page logs."""
    pages = page_logs(logs).where(_common("sid").isNotNull())
    p = F.col("page")
    return pages.groupBy(_common("mid").alias("mid"), _common("sid").alias("sid")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("page_count"),
        F.coalesce(F.sum(int_value(p.getItem("during_time"), "bigint")), F.lit(0)).alias("duration_sum"),
        F.min_by(p.getItem("page_id"), F.struct("ts", "seq")).alias("entry_page"),
        F.count(F.when(p.getItem("last_page_id").isNull(), 1)).alias("new_sessions"))


def traffic_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visit sessions per device: span, page count, dwell time and entry page."""
    return sessions(_logs(spark, root))


CONTEXT_SCHEMA = ("common map<string,variant>, page map<string,variant>, start map<string,variant>, err map<string,variant>, "
                  "displays array<map<string,variant>>, actions array<map<string,variant>>")


def context_records(logs: DataFrame) -> DataFrame:
    """The alternative split of ``logs(seq, ts, is_new, message)``, with more context per record.

    Start and error records keep the whole log, page records all but its
    errors, displays and actions.  Display and action records are flat: the
    element's fields with those of ``common``, which win where both have one;
    displays get the log's ``ts``, actions keep their own.  A log may give
    records of several kinds.  ``is_new`` is the repaired flag, and all other
    values keep their JSON types.

    Columns: ``log_type, seq, pos, record`` with ``record`` as JSON text.
    """
    def replaced(fields, by):
        return F.map_concat(F.map_filter(fields, lambda k, v: ~F.array_contains(F.map_keys(by), k)), by)

    parsed = logs.select("seq", "ts", "is_new", F.from_json("message", CONTEXT_SCHEMA).alias("log")).select("seq", "ts", "is_new", "log.*")
    flag = F.create_map(F.lit("is_new"), F.col("is_new").cast("variant"))
    parsed = parsed.withColumn("common", F.when(F.col("is_new").isNull(), F.col("common")).otherwise(replaced(F.col("common"), flag)))
    time = F.create_map(F.lit("ts"), F.col("ts").cast("variant"))

    def one(kind: str, pos, record):
        return F.struct(F.lit(kind).alias("log_type"), pos.cast("int").alias("pos"), F.to_json(record).alias("record"))

    def whole(kind: str, part: str, columns: list[str]):
        return F.when(F.col(part).isNotNull(), F.array(one(kind, F.lit(0), F.struct(*columns))))

    def each(kind: str, elements: str, finish):
        return F.transform(F.filter(elements, lambda e: e.isNotNull()),
                           lambda e, i: one(kind, i, finish(replaced(e, F.col("common")))))

    every = ["common", "page", "start", "err", "displays", "actions", "ts"]
    records = (whole("start", "start", every), whole("err", "err", every), whole("page", "page", ["common", "page", "start", "ts"]),
               each("display", "displays", lambda e: replaced(e, time)), each("action", "actions", lambda e: e))
    none = F.array().cast("array<struct<log_type:string,pos:int,record:string>>")
    return parsed.select("seq", F.explode(F.concat(*(F.coalesce(r, none) for r in records))).alias("r")).select(
        "r.log_type", "seq", "r.pos", "r.record")


def log_split_with_context(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Alternative log split that keeps more context per record."""
    feed = read_feed(spark, root, "topic_log")
    logs = clean_logs(feed, message="message")
    return context_records(with_repaired_flag(logs, zone, arrived_logs(feed)))
