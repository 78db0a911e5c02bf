"""What the streaming jobs emit, computed over the whole log.

A stream reads a topic in offset order and keeps a watermark: the largest
event time seen so far minus an allowed delay.  A record is late when the
watermark had already passed it on arrival.  These jobs compute, for every
record, the largest event time of the records before it (a blocked prefix
scan, see ``operators.ordering.running_max_before``) and so give exactly the
rows the streaming jobs in ``shoptide.streaming`` produce when records arrive
one by one.  Replays and restarts of the live jobs are checked against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import utc_day_number, window_start_ms
from shoptide.operators import ordering, orders, reviews, search, traffic
from shoptide.plans import common, sales, trade
from shoptide.session import reuse, scratch_dir
from shoptide.plans import reviews as review_plans
from shoptide.plans import search as search_plans
from shoptide.plans import traffic as traffic_plans
from shoptide.sources import envelope, topics
from shoptide.streaming import cleaning, jobs, sources


def window_closed(event_ms: Column, size_ms: int, max_before: Column, delay_ms: int) -> Column:
    """True when the record's window had closed before it arrived: its end is
    at or below the watermark (largest earlier event time minus the delay)."""
    end = window_start_ms(event_ms, size_ms) + F.lit(size_ms)
    return F.coalesce(end <= max_before - F.lit(delay_ms), F.lit(False))


def too_old(event_ms: Column, max_before: Column, delay_ms: int) -> Column:
    """True when the record is more than ``delay_ms`` behind the largest earlier event time."""
    return F.coalesce(event_ms < max_before - F.lit(delay_ms), F.lit(False))


def keyword_window_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 0) -> DataFrame:
    """Keyword counts per 10-second window as a stream with ``delay_ms`` allowed
    delay: tokens whose window had closed on arrival are not counted."""
    common.start(spark)
    events = reuse(traffic_plans.page_lines_of(spark, tables_dir).select(
        "log_offset", "mid", "ts", "last_page_id", "item_type", "item"))
    scanned = ordering.running_max_before(events, "log_offset", "ts", "_m")
    on_time = scanned.filter(~window_closed(F.col("ts"), 10_000, F.col("_m"), delay_ms)).drop("_m")
    return search.keyword_windows(search_plans.tokens_of(spark, tables_dir, on_time), 10_000)


def traffic_window_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Traffic per 10-second window as a stream: late events add nothing, and a
    device's first event of a day (by arrival) counts for uv only when on time.
    New-visitor flags are repaired in arrival order, too."""
    common.start(spark)
    groups = traffic_plans.TRAFFIC_GROUPS
    events = traffic_plans.page_events_of(spark, tables_dir, read_again=True, order_cols=["log_offset"])
    scanned = ordering.running_max_before(events, "log_offset", "ts", "_m")
    flagged = scanned.withColumn("_late", window_closed(F.col("ts"), 10_000, F.col("_m"), delay_ms))
    # Both the measures and the daily first events read the flagged events.
    flagged = reuse(flagged.select("log_offset", "mid", "ts", "last_page_id", "during_time", "_late", *groups))
    dayed = flagged.withColumn("_day", utc_day_number("ts"))
    firsts = ordering.earliest_by(dayed, ["mid", "_day"], F.col("log_offset"), ["ts", "_late", *groups])
    counted_firsts = firsts.filter(~F.col("_late"))
    on_time = flagged.filter(~F.col("_late"))
    m = traffic.traffic_measures(on_time, 10_000, groups, uv_events=counted_firsts)
    return traffic_plans.labelled(m, 10_000, groups)


def cart_user_window_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Daily first cart adds per 10-second window as a stream: a user's first
    add of a day (by arrival) counts only when its window was still open."""
    common.start(spark)
    adds = trade.cart_add_stream(spark, tables_dir).select("user_id", "ts", "log_offset")
    offsets = topics.read_table(spark, tables_dir, topics.BINLOG).select("log_offset")
    scanned = ordering.running_max_before(adds, "log_offset", "ts", "_m", bounds_from=offsets)
    flagged = scanned.withColumn("_late", window_closed(F.col("ts"), 10_000, F.col("_m"), delay_ms))
    dayed = flagged.withColumn("_day", utc_day_number("ts"))
    firsts = ordering.earliest_by(dayed, ["user_id", "_day"], F.col("log_offset"), ["ts", "_late"])
    return trade.first_add_windows(firsts.filter(~F.col("_late")))


def shop_messages_with_watermark_base(spark: SparkSession, tables_dir: str, time_col: str) -> DataFrame:
    """Shop messages of the change topic with ``_m``: the largest ``time_col``
    among shop messages with a smaller offset."""
    ch = envelope.read_changes(spark, tables_dir, images=envelope.TEXT)
    offsets = topics.read_table(spark, tables_dir, topics.BINLOG).select("log_offset")
    return ordering.running_max_before(ch, "log_offset", time_col, "_m", bounds_from=offsets)


def on_time_order_messages(spark: SparkSession, tables_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """The inserts that the order-line joins read, without late ones, each with its
    ``_m``; written once, as every join reads them."""
    scanned = shop_messages_with_watermark_base(spark, tables_dir, "src_ts_ms")
    on_time = scanned.filter(~too_old(F.col("src_ts_ms"), F.col("_m"), delay_ms))
    on_time = on_time.filter(F.col("tbl").isin(
        "order_detail", "order_info", "order_detail_activity", "order_detail_coupon") & (F.col("op") == "c"))
    return reuse(on_time.select("log_offset", "tbl", "op", "src_ts_ms", "after", "_m"))


def order_detail_stream_rows(on_time: DataFrame, bound_ms: int = 10_000) -> DataFrame:
    """Order-line facts as the time-bounded stream joins give them, with each
    line's ``_m`` kept for window lateness downstream."""
    lines = orders.order_lines(on_time).join(
        on_time.select(F.col("log_offset").alias("line_offset"), "_m"), "line_offset")
    ords = orders.new_orders(on_time)
    keyed = lines.filter(F.col("id").isNotNull() & F.col("order_id").isNotNull())
    lo = keyed.join(ords, (keyed["order_id"] == ords["oid"])
                    & (F.abs(keyed["ts_ms"] - ords["order_ts_ms"]) <= bound_ms), "inner")
    acts = orders.line_activities(on_time)
    cous = orders.line_coupons(on_time)
    with_act = lo.join(acts, (lo["id"] == acts["act_line_id"]) & (F.abs(lo["ts_ms"] - acts["act_ts_ms"]) <= bound_ms), "left")
    full = with_act.join(cous, (with_act["id"] == cous["cou_line_id"])
                         & (F.abs(with_act["ts_ms"] - cous["cou_ts_ms"]) <= bound_ms), "left")
    return full.select(*orders.fact_columns(), "_m", *orders.OFFSET_COLUMNS)


def order_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line facts with partners joined only within 10 s and late
    messages (more than 10 s behind) matching nothing."""
    common.start(spark)
    on_time = on_time_order_messages(spark, tables_dir)
    return order_detail_stream_rows(on_time).select(*orders.ORDER_DETAIL_COLUMNS)


def order_line_revisions_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Order lines as signed revisions: each version of a line takes back the one before.

    A version arrives with the last of its messages.  When its 5-second window had
    closed by then, its line is forgotten and the version is left out.
    """
    common.start(spark)
    on_time = on_time_order_messages(spark, tables_dir)
    rows = order_detail_stream_rows(on_time).drop("_m").withColumn("arrival", F.greatest(*orders.OFFSET_COLUMNS))
    bases = on_time.select(F.col("log_offset").alias("arrival"), "_m")
    versions = rows.join(bases, "arrival").filter(~window_closed(F.col("ts_ms"), 5_000, F.col("_m"), delay_ms))
    versions = versions.fillna(0, orders.AMOUNT_COLUMNS)
    order = ["arrival", *orders.OFFSET_COLUMNS]
    return orders.retract_versions(versions, "id", order, orders.AMOUNT_COLUMNS).select(*orders.REVISION_COLUMNS)


def _stream_lines(spark: SparkSession, tables_dir: str, size_ms: int, delay_ms: int) -> DataFrame:
    rows = order_detail_stream_rows(on_time_order_messages(spark, tables_dir))
    one = rows.dropDuplicates(["order_id", "id"])
    return one.filter(~window_closed(F.col("ts_ms"), size_ms, F.col("_m"), delay_ms))


def province_order_window_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Province sales per 10-second window as a stream; lines whose window had
    closed on arrival are not counted."""
    common.start(spark)
    lines = _stream_lines(spark, tables_dir, 10_000, delay_ms)
    return sales.province_window_totals(lines, common.province_names(spark, tables_dir), 10_000)


def sku_order_window_stream(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """SKU sales per 5-second window as a stream; a line's versions count once."""
    common.start(spark)
    lines = _stream_lines(spark, tables_dir, 5_000, delay_ms)
    return sales.sku_window_totals(lines, common.sku_flat(spark, tables_dir), 5_000)


def on_time_review_pairs(spark: SparkSession, tables_dir: str, bound_ms: int, delay_ms: int) -> DataFrame:
    scanned = shop_messages_with_watermark_base(spark, tables_dir, "ts_ms")
    on_time = scanned.filter(~too_old(F.col("ts_ms"), F.col("_m"), delay_ms)).drop("_m")
    on_time = reuse(on_time.filter(F.col("tbl").isin("comment_info", "order_info")))
    return reviews.join_reviews_to_orders(
        reviews.review_changes(on_time), reviews.order_row_images(on_time), common.dictionary(spark, tables_dir),
        bound_ms)


def review_join_stream(spark: SparkSession, tables_dir: str, bound_ms: int = 60_000,
                       delay_ms: int = 5_000) -> DataFrame:
    """Reviews joined to order changes within one minute as a stream keyed on
    envelope time with a 5-second delay: late messages join nothing."""
    common.start(spark)
    return on_time_review_pairs(spark, tables_dir, bound_ms, delay_ms).select(*reviews.JOINED_COLUMNS)


def review_moderation_stream(spark: SparkSession, tables_dir: str, bound_ms: int = 60_000,
                             delay_ms: int = 5_000) -> DataFrame:
    """Each review of an order graded once, from the pairs that the live join finds in time."""
    common.start(spark)
    deduped = reviews.dedup_reviews(on_time_review_pairs(spark, tables_dir, bound_ms, delay_ms))
    graded = reviews.moderate(reviews.to_moderate(deduped), *review_plans.moderation_terms(spark, tables_dir))
    return graded.select(*reviews.GRADED_COLUMNS)


def refund_facts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund-request facts as the unbounded stream joins leave them in the
    keyed fact table: every refund eventually meets its order's update."""
    common.start(spark)
    return common.refund_facts(spark, tables_dir)


def refund_success_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refund-success table as the live job leaves it after reading the whole change topic."""
    common.start(spark)
    folder = scratch_dir(spark, "refund-success")
    changes = sources.topic_table_stream(spark, tables_dir, topics.BINLOG)
    query = jobs.start_refund_successes(
        changes, common.dictionary(spark, tables_dir), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return jobs.refund_success_table_at(spark, f"{folder}/table")


def visitor_repair_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-visitor flags repaired in arrival order: each device's anchor comes
    from its first good line by offset; nothing is dropped for lateness."""
    from shoptide.sources import app_log

    common.start(spark)
    lines = app_log.parse_log_lines(topics.read_topic(spark, tables_dir, topics.APP_LOG))
    good = lines.filter("good")
    return traffic.repair_new_flags(good, ["log_offset"]).select("log_offset", "mid", "is_new")


def log_cleaning_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the live log-cleaning job has written to its three outputs after reading the whole log."""
    common.start(spark)
    folder = scratch_dir(spark, "log-cleaning")
    log = sources.topic_table_stream(spark, tables_dir, topics.APP_LOG)
    query = cleaning.start_log_cleaning(log, f"{folder}/tables", f"{folder}/checkpoint")
    query.awaitTermination()
    return cleaning.outputs(spark, f"{folder}/tables")
