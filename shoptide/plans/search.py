"""Search keyword jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import utc_date
from shoptide.operators import search
from shoptide.plans import common, traffic
from shoptide.sources import lexicons


def tokens_of(spark: SparkSession, tables_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Search tokens with the line's ``log_offset``, ``mid`` and ``ts``."""
    events = events if events is not None else traffic.page_lines_of(spark, tables_dir)
    terms = lexicons.terms_of(lexicons.read_lexicon_terms(spark, tables_dir), lexicons.SEGMENT)
    han = search.han_segment_terms(terms)
    return search.tokenize(search.search_phrases(events), han, ["log_offset", "mid", "ts"])


def search_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search phrases split into keywords, one row per token, repeats kept."""
    common.start(spark)
    return tokens_of(spark, tables_dir).select("log_offset", "pos", "keyword")


def search_keyword_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts per 10-second window for the serving table."""
    common.start(spark)
    return search.keyword_windows(tokens_of(spark, tables_dir), 10_000)


def top_keywords_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most searched keywords of each UTC day."""
    common.start(spark)
    return search.top_keywords_daily(tokens_of(spark, tables_dir), 10)


def blocked_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search keywords on the blocked list, with daily token and device counts."""
    common.start(spark)
    blocked = lexicons.terms_of(lexicons.read_lexicon_terms(spark, tables_dir), lexicons.BLOCKED).select(
        F.col("term").alias("keyword")).distinct()
    hits = tokens_of(spark, tables_dir).join(blocked, "keyword", "left_semi")
    return hits.groupBy(utc_date("ts").alias("dt"), "keyword").agg(
        F.count(F.lit(1)).alias("token_count"), F.countDistinct("mid").alias("devices"))
