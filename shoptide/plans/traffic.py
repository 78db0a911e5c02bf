"""App log jobs: cleaning, page events, visitors and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import HOUR_FORMAT, utc_date, window_labels
from shoptide.operators import ordering, traffic
from shoptide.plans import common
from shoptide.session import reuse
from shoptide.sources import app_log, envelope, topics

TRAFFIC_GROUPS = ["ar", "ch", "vc", "is_new"]
TRAFFIC_MEASURES = ["pv_ct", "uv_ct", "sv_ct", "dur_sum"]


def cleaned_log(spark: SparkSession, tables_dir: str, order_cols: list[str] | None = None) -> DataFrame:
    """Every line with its status and repaired fields, without its text.

    The parsed fields are written once, as the repair reads each line twice and most
    jobs read the repaired lines again.
    """
    lines = app_log.parse_log_lines(topics.read_topic(spark, tables_dir, topics.APP_LOG))
    return traffic.clean_log(reuse(lines.drop("value", "received_at")), order_cols)


def page_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines with a page, for jobs that do not need repaired new-visitor flags."""
    return app_log.parse_log_lines(topics.read_topic(spark, tables_dir, topics.APP_LOG)).filter("has_page")


def page_events_of(spark: SparkSession, tables_dir: str, read_again: bool = False,
                   order_cols: list[str] | None = None) -> DataFrame:
    """Typed page events (the page log), written once for jobs that read them in several branches."""
    events = traffic.page_events(cleaned_log(spark, tables_dir, order_cols))
    return reuse(events) if read_again else events


def log_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line marked good or bad; good lines carry the repaired
    new-visitor flag and whether they hold a page."""
    common.start(spark)
    return cleaned_log(spark, tables_dir).select("log_offset", "status", "mid", "ts", "is_new", "has_page")


def page_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page events: one row per good line that has a page."""
    common.start(spark)
    return page_events_of(spark, tables_dir)


def log_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text, at its first arrival, with its copy count."""
    common.start(spark)
    log = topics.read_topic(spark, tables_dir, topics.APP_LOG).filter(F.col("value").isNotNull())
    agg = log.groupBy("value").agg(
        F.min_by(F.struct("log_offset", "received_at"), "log_offset").alias("_f"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(F.col("_f.log_offset").alias("first_offset"), F.col("_f.received_at").alias("received_at"),
                      "copies", "value")


def daily_visitor_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page event with ``uv`` = 1 on its device's first event of the UTC day."""
    common.start(spark)
    flagged = traffic.daily_first_flags(page_events_of(spark, tables_dir))
    return flagged.select("log_offset", "mid", "dt", F.col("uv").cast("int").alias("uv"))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: page views, session starts, dwell, first and last times."""
    common.start(spark)
    ev = page_events_of(spark, tables_dir)
    return ev.groupBy("mid", utc_date("ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.sum(traffic.session_start("last_page_id")).cast("bigint").alias("session_starts"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dwell_ms"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def new_visitor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views, devices, new and returning devices per area."""
    common.start(spark)
    ev = page_events_of(spark, tables_dir).withColumn("dt", utc_date("ts"))
    agg = ev.groupBy("dt", "ar").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.countDistinct("mid").alias("devices"),
        F.countDistinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices"),
    )
    return agg.select("dt", "ar", "page_views", "devices", "new_devices",
                      (F.col("devices") - F.col("new_devices")).alias("returning_devices"))


# Groups whose sketch estimate is at most this many devices are recounted
# exactly; larger groups keep the sketch (relative error about 1%).
EXACT_BELOW = 200


def daily_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day and area.

    A HyperLogLog++ sketch per group bounds the error for large groups; small
    groups, where one register collision would show, are recounted exactly.
    The recount only touches the rows of small groups.
    """
    common.start(spark)
    ev = page_events_of(spark, tables_dir, read_again=True).select(utc_date("ts").alias("dt"), "ar", "mid")
    est = ev.groupBy("dt", "ar").agg(F.approx_count_distinct("mid", rsd).alias("approx_devices"))
    small = est.filter(F.col("approx_devices") <= EXACT_BELOW).select("dt", "ar")
    keys = ["dt", "ar"]
    exact = ev.join(small, [ev[k].eqNullSafe(small[k]) for k in keys], "left_semi").groupBy("dt", "ar").agg(
        F.countDistinct("mid").alias("exact_devices"))
    out = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return out.select(est["dt"], est["ar"],
                      F.coalesce(F.col("exact_devices"), F.col("approx_devices")).cast("bigint").alias("approx_devices"))


def labelled(measures: DataFrame, size_ms: int, groups: list[str]) -> DataFrame:
    return measures.select(*window_labels(F.col("_w"), size_ms), *groups, *TRAFFIC_MEASURES)


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pv, uv, sv and dwell per 10-second window by area, channel, version and
    new-visitor flag."""
    common.start(spark)
    m = traffic.traffic_measures(page_events_of(spark, tables_dir), 10_000, TRAFFIC_GROUPS)
    return labelled(m, 10_000, TRAFFIC_GROUPS)


def traffic_hourly_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic summary with one-hour windows, by channel."""
    common.start(spark)
    m = traffic.traffic_measures(page_events_of(spark, tables_dir), 3_600_000, ["ch"])
    return labelled(m, 3_600_000, ["ch"])


def _lag_rows(rows: DataFrame, topic: str, delay_ms: int, offsets: DataFrame) -> DataFrame:
    scanned = ordering.running_max_before(rows, "log_offset", "et", "_m", bounds_from=offsets)
    lag = F.greatest(F.coalesce(F.col("_m") - F.col("et"), F.lit(0)), F.lit(0))
    return scanned.select(
        F.lit(topic).alias("topic"),
        F.date_format("received_at", HOUR_FORMAT).alias("hour"),
        lag.alias("lag"),
    )


def late_row_audit(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per topic and hour of arrival: rows, rows trailing the running maximum
    event time by more than ``delay_ms``, and the largest lag."""
    common.start(spark)
    lines = app_log.parse_log_lines(topics.read_topic(spark, tables_dir, topics.APP_LOG))
    logs = lines.filter("good").select("log_offset", "received_at", F.col("ts").alias("et"))
    msgs = envelope.parse_changes(topics.distinct_messages(topics.read_topic(spark, tables_dir, topics.BINLOG)),
                                  envelope.TEXT)
    msgs = msgs.select("log_offset", "received_at", F.col("src_ts_ms").alias("et"))
    log_offsets = topics.read_table(spark, tables_dir, topics.APP_LOG).select("log_offset")
    msg_offsets = topics.read_table(spark, tables_dir, topics.BINLOG).select("log_offset")
    rows = _lag_rows(logs, "app_log", delay_ms, log_offsets).unionByName(
        _lag_rows(msgs, "binlog_rows", delay_ms, msg_offsets))
    return rows.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > delay_ms, 1)).alias("late_rows"),
        F.max("lag").cast("bigint").alias("max_lag_ms"),
    )
