"""Sales summaries: windowed serving tables and daily reports over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import window_labels, window_start_ms
from shoptide.operators.dimensions import SKU_TABLES
from shoptide.operators.orders import AMOUNT_COLUMNS
from shoptide.plans import common


SKU_SUMMARY_COLUMNS = [
    "stt", "edt", "cur_date", "sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name",
    "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
    "category3_name", "original_amount", "activity_amount", "coupon_amount", "total_amount",
]
PROVINCE_SUMMARY_COLUMNS = [
    "stt", "edt", "cur_date", "province_id", "province_name", "order_count", "total_amount",
]


def zero():
    return F.lit(0).cast("decimal(16,2)")


def z(c: str):
    """A decimal column with missing values as zero."""
    return F.coalesce(F.col(c), zero())


def dsum(c: str):
    return F.sum(F.coalesce(F.col(c), zero())).cast("decimal(16,2)")


def province_window_totals(lines: DataFrame, names: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Distinct orders and total amount per province and tumbling window,
    aggregated first and then enriched with the province name (left join:
    an unknown province keeps its row)."""
    agg = lines.groupBy(window_start_ms("ts_ms", size_ms).alias("_w"), "province_id").agg(
        F.countDistinct("order_id").alias("order_count"), dsum("split_total_amount").alias("total_amount")
    )
    enriched = agg.join(names, "province_id", "left")
    return enriched.select(*window_labels(F.col("_w"), size_ms), "province_id", "province_name",
                           "order_count", "total_amount")


def sku_window_totals(lines: DataFrame, skus: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """The four amounts per SKU and tumbling window, aggregated first, then
    enriched with the flattened SKU dimension (left join)."""
    agg = lines.groupBy(window_start_ms("ts_ms", size_ms).alias("_w"), "sku_id").agg(
        dsum("split_original_amount").alias("original_amount"),
        dsum("split_activity_amount").alias("activity_amount"),
        dsum("split_coupon_amount").alias("coupon_amount"),
        dsum("split_total_amount").alias("total_amount"),
    )
    enriched = agg.join(skus, "sku_id", "left")
    return enriched.select(*window_labels(F.col("_w"), size_ms), *SKU_SUMMARY_COLUMNS[3:])


def province_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amount and distinct orders per province per 10-second window,
    with the province name, for the serving table."""
    ji = common.job_input(spark, tables_dir, common.LINE_TABLES + ["base_province"], snapshot=True)
    return province_window_totals(ji.line_facts(), ji.province_names())


def sku_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line amounts per SKU per 5-second window with SKU, SPU, trademark
    and category names, for the serving table."""
    ji = _sku_input(spark, tables_dir)
    return sku_window_totals(ji.line_facts(), ji.sku_flat())


def _sku_input(spark: SparkSession, tables_dir: str) -> common.JobInput:
    return common.job_input(spark, tables_dir, common.LINE_TABLES + list(SKU_TABLES), snapshot=True)


def _daily_by(lines: DataFrame, skus: DataFrame, key: str, name: str) -> DataFrame:
    agg_cols = [
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
        dsum("split_total_amount").alias("total_amount"),
    ]
    # The SKU dimension is one row per SKU; join it before grouping since the
    # group key comes from it.
    keyed = lines.join(skus.select("sku_id", key, name), "sku_id", "left")
    agg = keyed.groupBy("date_id", key).agg(F.max(name).alias(name), *agg_cols)
    return agg.select("date_id", key, name, "order_count", "line_count", "units", "total_amount")


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, lines, units and amount per top-level category."""
    ji = _sku_input(spark, tables_dir)
    return _daily_by(ji.line_facts(), ji.sku_flat(), "category1_id", "category1_name")


def trademark_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, lines, units and amount per trademark."""
    ji = _sku_input(spark, tables_dir)
    return _daily_by(ji.line_facts(), ji.sku_flat(), "tm_id", "tm_name")


def outer_join_all(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join of aggregated frames on ``keys`` (nulls match nulls)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, [out[k].eqNullSafe(f[k]) for k in keys], "full").select(
            *[F.coalesce(out[k], f[k]).alias(k) for k in keys],
            *[out[c] for c in out.columns if c not in keys],
            *[f[c] for c in f.columns if c not in keys],
        )
    return out


def province_daily_net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross sales, refunds requested, refunds paid and net sales per province."""
    ji = common.job_input(spark, tables_dir, common.LINE_TABLES + common.SUCCESS_TABLES, snapshot=True)
    keys = ["date_id", "province_id"]
    gross = ji.line_facts().groupBy(*keys).agg(dsum("split_total_amount").alias("gross_amount"))
    req = ji.refund_facts().groupBy(*keys).agg(dsum("refund_amount").alias("requested_amount"))
    paid = ji.refund_success_facts().groupBy(*keys).agg(dsum("refund_amount").alias("paid_amount"))
    out = outer_join_all([gross, req, paid], keys)
    return out.select(
        *keys, z("gross_amount").alias("gross_amount"), z("requested_amount").alias("requested_amount"),
        z("paid_amount").alias("paid_amount"),
        (z("gross_amount") - z("paid_amount")).cast("decimal(16,2)").alias("net_amount"),
    )


def sku_refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ordered, refund requests and refunded units per SKU, with the refund rate."""
    ji = common.job_input(spark, tables_dir, common.LINE_TABLES + common.REFUND_TABLES, snapshot=True)
    ordered = ji.line_facts().groupBy("sku_id").agg(
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("ordered_units"))
    refunds = ji.refund_facts().groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("refund_requests"),
        F.coalesce(F.sum("refund_num"), F.lit(0)).cast("bigint").alias("refunded_units"))
    out = outer_join_all([ordered, refunds], ["sku_id"])
    ou = F.coalesce(F.col("ordered_units"), F.lit(0)).cast("bigint")
    ru = F.coalesce(F.col("refunded_units"), F.lit(0)).cast("bigint")
    return out.select(
        "sku_id", ou.alias("ordered_units"),
        F.coalesce(F.col("refund_requests"), F.lit(0)).cast("bigint").alias("refund_requests"),
        ru.alias("refunded_units"),
        F.when(ou != 0, ru.cast("double") / ou.cast("double")).alias("refund_rate"),
    )


def user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: orders, lines, amount spent, refund requests and refunded amount."""
    ji = common.job_input(spark, tables_dir, common.LINE_TABLES + common.REFUND_TABLES, snapshot=True)
    spent = ji.line_facts().groupBy("user_id").agg(
        F.countDistinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("line_count"),
        dsum("split_total_amount").alias("spent_amount"))
    refunds = ji.refund_facts().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("refund_requests"), dsum("refund_amount").alias("refund_amount"))
    out = outer_join_all([spent, refunds], ["user_id"])
    return out.select(
        "user_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("spent_amount", zero()).alias("spent_amount"),
        F.coalesce("refund_requests", F.lit(0)).cast("bigint").alias("refund_requests"),
        F.coalesce("refund_amount", zero()).alias("refund_amount"),
    )


def activity_coupon_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promotion activity: lines, orders, reductions granted and amount paid.

    A line counts once per activity however many rows it has under it.
    """
    from shoptide.operators import orders

    ch = common.job_input(spark, tables_dir, common.LINE_TABLES + ["order_detail_activity"], ops=["c"]).changes
    lines = orders.lines_with_orders(orders.order_lines(ch), orders.new_orders(ch))
    acts = orders.line_activities(ch).select("act_line_id", "activity_id").filter(F.col("activity_id").isNotNull()).distinct()
    per_line = lines.select("id", "order_id", *AMOUNT_COLUMNS).dropDuplicates(["order_id", "id"])
    joined = per_line.join(acts, per_line["id"] == acts["act_line_id"], "inner")
    return joined.groupBy("activity_id").agg(
        F.countDistinct("id").alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        dsum("split_activity_amount").alias("activity_amount"),
        dsum("split_total_amount").alias("total_amount"),
    )
