"""Promotion and refund reports added on top of the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.operators import orders
from shoptide.operators.orders import AMOUNT_COLUMNS
from shoptide.plans import common
from shoptide.plans.sales import dsum
from shoptide.session import reuse


def coupon_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon: lines, orders, coupon reduction granted and amount paid.

    The coupon counterpart of the activity report: a line counts once per
    coupon however many coupon rows name it; lines join their order first,
    as in the order-line fact.
    """
    ji = common.job_input(spark, tables_dir, common.LINE_TABLES + ["order_detail_coupon"], ops=["c"])
    ch = ji.changes
    lines = orders.lines_with_orders(orders.order_lines(ch), orders.new_orders(ch))
    per_line = lines.select("id", "order_id", *AMOUNT_COLUMNS).dropDuplicates(["order_id", "id"])
    cous = orders.line_coupons(ch).select("cou_line_id", "coupon_id").filter(F.col("coupon_id").isNotNull()).distinct()
    joined = per_line.join(cous, per_line["id"] == cous["cou_line_id"], "inner")
    return joined.groupBy("coupon_id").agg(
        F.countDistinct("id").alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        dsum("split_coupon_amount").alias("coupon_amount"),
        dsum("split_total_amount").alias("total_amount"),
    )


def refund_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refund request with a paid refund: hours from the request to the
    payment callback.

    Refund facts and refund-success facts join on (order_id, sku_id); a
    request without a paid refund has no row.  Both sides are keyed facts
    (one row per id), so the join moves one row per refund.
    """
    ji = common.job_input(spark, tables_dir, common.SUCCESS_TABLES, snapshot=True)
    req = ji.refund_facts().select(
        F.col("id").alias("refund_id"), "order_id", "sku_id", "user_id", "province_id",
        F.col("create_time").alias("requested_ts"), "refund_amount")
    paid = ji.refund_success_facts().select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"), F.col("sku_id").alias("p_sku_id"),
        F.col("callback_time").alias("paid_ts"))
    joined = req.join(paid, (req["order_id"] == paid["p_order_id"]) & (req["sku_id"] == paid["p_sku_id"]), "inner")
    hours = ((F.col("paid_ts") - F.col("requested_ts")) / F.lit(3_600_000)).cast("double")
    return joined.select("refund_id", "payment_id", "order_id", "sku_id", "user_id", "province_id",
                         "requested_ts", "paid_ts", hours.alias("latency_hours"), "refund_amount")


def sku_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU and UTC day: detail-page views, cart adds and ordered lines,
    with the view-to-order conversion.

    Views are page events on ``good_detail`` whose item is a SKU id; cart adds
    are the qualifying cart changes; ordered lines are order-line facts (one
    per line, by ``date_id``).  Each source is aggregated to (day, SKU) before
    the three are joined, so the joins move one row per day and SKU.
    """
    from shoptide.functions.time import utc_date
    from shoptide.operators import cart
    from shoptide.plans import traffic
    from shoptide.plans.sales import outer_join_all

    ji = common.job_input(spark, tables_dir, [cart.CART_TABLE] + common.LINE_TABLES)
    views = traffic.page_events_of(spark, tables_dir).filter(
        (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id") & F.col("item").isNotNull())
    v = views.groupBy(utc_date("ts").alias("dt"), F.col("item").alias("sku_id")).agg(
        F.count(F.lit(1)).alias("detail_views"), F.countDistinct("mid").alias("viewers"))
    c = cart.cart_adds(ji.of([cart.CART_TABLE])).groupBy(utc_date("ts").alias("dt"), "sku_id").agg(
        F.count(F.lit(1)).alias("cart_adds"), F.sum("sku_num").cast("bigint").alias("cart_units"))
    o = ji.line_facts().groupBy(F.col("date_id").alias("dt"), "sku_id").agg(
        F.count(F.lit(1)).alias("ordered_lines"), F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("ordered_units"))
    out = outer_join_all([v, c, o], ["dt", "sku_id"])

    def n(col: str):
        return F.coalesce(F.col(col), F.lit(0)).cast("bigint")

    return out.select(
        "dt", "sku_id", n("detail_views").alias("detail_views"), n("viewers").alias("viewers"),
        n("cart_adds").alias("cart_adds"), n("cart_units").alias("cart_units"),
        n("ordered_lines").alias("ordered_lines"), n("ordered_units").alias("ordered_units"),
        F.when(n("detail_views") > 0, n("ordered_lines").cast("double") / n("detail_views").cast("double"))
        .alias("view_to_order"),
    )


def sku_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs bought in the same orders, and how much more often than by chance.

    Pairs are formed within each order and counted from there on, so a SKU that is in
    very many orders is only a key of partial sums.
    """
    common.start(spark)
    baskets = reuse(common.line_facts(spark, tables_dir).filter(F.col("sku_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_set("sku_id")).alias("skus")))
    sku_orders = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("orders"))
    pairs = baskets.select("skus", F.posexplode("skus").alias("i", "sku_a")).select(
        "sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("pair_orders"))
    for side in ("a", "b"):
        counts = counts.join(sku_orders.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"{side}_orders")), f"sku_{side}")
    lift = F.col("pair_orders").cast("double") * baskets.count() / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return counts.select("sku_a", "sku_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift"))


def nearest_ranks(values: DataFrame, groups: list[str], value: str, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles of each group, with its number of values as ``n``.

    Values are first counted, so a group is only ever read as its distinct values in order.
    """
    counts = values.groupBy(*groups, value).agg(F.count("*").alias("same"))
    group = Window.partitionBy(*groups)
    ranked = counts.withColumn("n", F.sum("same").over(group)).withColumn("up_to", F.sum("same").over(group.orderBy(value)))
    picks = [F.min(F.when(100 * F.col("up_to") >= p * F.col("n"), F.col(value))).alias(f"p{p}") for p in percents]
    return ranked.groupBy(*groups).agg(F.max("n").alias("n"), *picks)


def refund_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds paid per day and province, with percentiles of the hours since they were requested.

    A payment answers the latest request of its order and SKU that was made before it.
    """
    ji = common.job_input(spark, tables_dir, common.SUCCESS_TABLES, snapshot=True)
    paid = ji.refund_success_facts().select("id", "order_id", "sku_id", "date_id", "province_id", "callback_time")
    requests = orders.refund_requests(ji.of(["order_refund_info"])).select("order_id", "sku_id", "create_time")
    waits = paid.join(requests, ["order_id", "sku_id"]).filter("create_time <= callback_time").groupBy(
        "id", "date_id", "province_id").agg(F.min(F.col("callback_time") - F.col("create_time")).alias("ms"))
    found = nearest_ranks(waits, ["date_id", "province_id"], "ms", [50, 90, 99])
    return found.select("date_id", "province_id", F.col("n").alias("refund_count"),
                        *((F.col(f"p{p}") / 3_600_000).alias(f"p{p}_hours") for p in (50, 90, 99)))
