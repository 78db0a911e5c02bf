"""Reports on visits: page paths, clicks on displayed SKUs, returning devices and what brought an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.functions.time import utc_date, utc_day_number
from shoptide.operators import cdc, ordering
from shoptide.plans import common, traffic
from shoptide.sources import app_log, topics
from shoptide.sources.envelope import change_order

DETAIL_PAGE, SKU_ITEM = "good_detail", "sku_id"


def page_lines_once(spark: SparkSession, tables_dir: str, columns: list[str], displays: bool = False) -> DataFrame:
    """Page lines with their flags as written; a line delivered again counts once, at its first arrival.

    Copies are told by the digest of the whole line, so only the wanted columns are shuffled.
    """
    common.start(spark)
    lines = app_log.parse_log_lines(topics.read_topic(spark, tables_dir, topics.APP_LOG), displays)
    pages = lines.filter("has_page").withColumn("line", F.sha2("value", 256))
    return ordering.earliest_by(pages, ["line"], F.col("log_offset"), ["log_offset", *columns]).drop("line")


def session_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session of a device, the pages in order, their number, and the first and last time."""
    events = page_lines_once(spark, tables_dir, ["mid", "sid", "ts", "page_id"]).filter("sid <> ''")
    steps = events.groupBy("mid", "sid").agg(F.sort_array(F.collect_list(F.struct("ts", "log_offset", "page_id"))).alias("steps"))
    return steps.select("mid", "sid", F.col("steps.page_id").alias("path"), F.size("steps").alias("path_length"),
                        F.col("steps")[0]["ts"].alias("first_ts"), F.element_at("steps", -1)["ts"].alias("last_ts"))


def sku_display_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions and clicks of displayed SKUs per screen position.

    An impression is clicked when the next page of its session is that SKU's detail page.
    """
    events = page_lines_once(spark, tables_dir, ["mid", "sid", "ts", "page_id", "item_type", "item", "displays"], displays=True)
    shown = F.filter("displays", lambda d: (d["item_type"] == SKU_ITEM) & d["item"].isNotNull())
    # An event without a session has no next one, so it stands alone.
    alone = F.when(F.coalesce("sid", F.lit("")) == "", F.col("log_offset"))
    session = Window.partitionBy("mid", "sid", alone).orderBy("ts", "log_offset")
    opened = F.when((F.col("page_id") == DETAIL_PAGE) & (F.col("item_type") == SKU_ITEM), F.col("item"))
    events = events.select("mid", "sid", "ts", "log_offset", shown.alias("shown"), opened.alias("opened"))
    shows = events.withColumn("clicked", F.lead("opened").over(session)).select(
        utc_date("ts").alias("dt"), "clicked", F.explode("shown").alias("d"))
    counts = shows.groupBy("dt", F.col("d.item").alias("sku_id"), F.col("d.pos_id").alias("pos_id")).agg(
        F.count("*").alias("impressions"), F.count(F.when(F.col("clicked") == F.col("d.item"), 1)).alias("clicks"))
    return counts.withColumn("click_rate", F.col("clicks") / F.col("impressions"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the devices that were new on a day, how many had a page event on each later day.

    Each device is reduced to the set of days it was active on, from which all cells are counted.
    """
    common.start(spark)
    day = utc_day_number("ts")
    devices = traffic.page_events_of(spark, tables_dir).groupBy("mid").agg(
        F.min(F.when(F.col("is_new") == "1", day)).alias("cohort"), F.collect_set(day).alias("days"))
    active = devices.filter(F.col("cohort").isNotNull()).select("cohort", F.explode("days").alias("day")).groupBy(
        "cohort", (F.col("day") - F.col("cohort")).cast("int").alias("day_offset")).agg(F.count("*").alias("active_devices"))
    # All devices of a cohort are active on its first day.
    whole = F.max(F.when(F.col("day_offset") == 0, F.col("active_devices"))).over(Window.partitionBy("cohort"))
    cells = active.withColumn("cohort_devices", whole)
    return cells.select(utc_date(F.col("cohort") * 86_400_000).alias("cohort_dt"), "day_offset", "cohort_devices",
                        "active_devices", (F.col("active_devices") / F.col("cohort_devices")).alias("retention"))


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its buyer's last visit before it: device, session, channel and time."""
    changes = cdc.of_table(common.fact_changes(common.start(spark), tables_dir, ["order_info"], ["c"]), "order_info", ["c"])
    created = changes.select(V.text("after", "id").alias("order_id"), V.text("after", "user_id").alias("user_id"),
                             V.long("after", "create_time").alias("at"), V.money("after", "total_amount").alias("total_amount"),
                             change_order().alias("corder")).filter(F.col("order_id").isNotNull())
    orders = ordering.latest_by(created, ["order_id"], F.col("corder"), ["user_id", "at", "total_amount"])
    visits = traffic.page_lines_of(spark, tables_dir).filter("uid <> ''").select(
        F.col("uid").alias("user_id"), F.col("ts").alias("at"), "mid", "sid", "ch", F.col("ts").alias("visit_ts"),
        F.struct(F.col("ts").alias("at"), F.lit(0).alias("side"), "log_offset").alias("place"))
    # A visit comes before an order of the same time.
    orders = orders.withColumn("place", F.struct("at", F.lit(1).alias("side"), F.lit(0).cast("bigint").alias("log_offset")))
    found = ordering.last_before(visits, orders, "user_id", ["mid", "sid", "ch", "visit_ts"])
    return found.select("order_id", "user_id", F.col("at").alias("create_time"), "total_amount", "mid", "sid", "ch", "visit_ts")
