"""Review jobs: flattening, order join, dedup and moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.operators import ordering, reviews
from shoptide.plans import common
from shoptide.sources import lexicons
from shoptide.sources.envelope import change_order


def review_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review change with an after image, flattened."""
    common.start(spark)
    return reviews.review_changes(common.fact_changes(spark, tables_dir, ["comment_info"]))


def joined_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    ji = common.job_input(spark, tables_dir, ["comment_info", "order_info", "base_dic"], snapshot=True)
    return reviews.join_reviews_to_orders(
        reviews.review_changes(ji.of(["comment_info"])), reviews.order_row_images(ji.of(["order_info"])),
        ji.dictionary())


def review_order_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review joined to every change of its order within one minute."""
    common.start(spark)
    return joined_reviews(spark, tables_dir).select(*reviews.JOINED_COLUMNS)


def review_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One joined row per (order_id, ts_ms), keeping the earliest order change."""
    common.start(spark)
    return reviews.dedup_reviews(joined_reviews(spark, tables_dir))


def review_dedup_bloom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated joined reviews per (order_id, ts_ms), any joined row kept.

    The streaming form keeps seen keys in the state store; in batch the
    exact grouping is as cheap as a filter and never drops a key.
    """
    common.start(spark)
    joined = joined_reviews(spark, tables_dir)
    return joined.dropDuplicates(["order_id", "ts_ms"]).select(*reviews.JOINED_COLUMNS)


def moderation_terms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The blocked terms as rows and the sensitive ones as a list."""
    terms = lexicons.read_lexicon_terms(spark, tables_dir)
    sensitive = [r["term"] for r in lexicons.terms_of(terms, lexicons.SENSITIVE).collect()]
    return lexicons.terms_of(terms, lexicons.BLOCKED), sensitive


def graded_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = reviews.dedup_reviews(joined_reviews(spark, tables_dir))
    return reviews.moderate(reviews.to_moderate(deduped), *moderation_terms(spark, tables_dir))


def review_moderation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews graded P0 (blocked last segment), P1 (sensitive
    words) or clean."""
    common.start(spark)
    return graded_reviews(spark, tables_dir).select(*reviews.MODERATION_COLUMNS)


def review_violation_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and graded violations per SKU."""
    common.start(spark)
    g = graded_reviews(spark, tables_dir)
    agg = g.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("violation_grade") == "P0", 1)).alias("p0_count"),
        F.count(F.when(F.col("violation_grade") == "P1", 1)).alias("p1_count"),
    )
    return agg.withColumn("violation_share", (F.col("p0_count") + F.col("p1_count")) / F.col("reviews"))


def review_rating_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live review counts per SKU and rating, with the rating name."""
    ji = common.job_input(spark, tables_dir, ["comment_info", "base_dic"], snapshot=True)
    ch = ji.of(["comment_info"])
    img = F.coalesce(F.col("after"), F.col("before"))
    rows = ch.select(
        V.as_text(img["id"]).alias("id"), "op", V.text("after", "sku_id").alias("sku_id"),
        V.text("after", "appraise").alias("appraise"), change_order().alias("corder"))
    live = ordering.latest_by(rows, ["id"], F.col("corder"), ["op", "sku_id", "appraise"]).filter(F.col("op") != "d")
    counts = live.groupBy("sku_id", "appraise").agg(F.count(F.lit(1)).alias("reviews"))
    dic = ji.dictionary().select(F.col("dic_code").alias("appraise"), "dic_name")
    return counts.join(dic, "appraise", "left").select("sku_id", "appraise", "dic_name", "reviews")
