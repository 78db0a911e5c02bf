"""Live review moderation in two jobs: one publishes reviews with their order changes, the next grades each review once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators import reviews
from shoptide.session import configure
from shoptide.streaming.jobs import review_pairs

ORDER_REVIEW_SCHEMA = """ts_ms BIGINT, db STRING, tbl STRING, server_id STRING, op STRING, id STRING, user_id STRING,
    sku_id STRING, spu_id STRING, order_id STRING, appraise STRING, dic_name STRING, comment_txt STRING,
    nick_name STRING, create_time BIGINT, ds STRING, info_op STRING, info_tm_ms BIGINT, info_id STRING,
    info_user_id STRING, info_consignee STRING, info_order_status STRING, info_province_id STRING,
    info_total_amount DECIMAL(16,2), info_offset BIGINT"""


def _append(rows: DataFrame, out_path: str, checkpoint_path: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def start_order_reviews(source: DataFrame, dictionary: DataFrame, out_path: str, checkpoint_path: str,
                        available_now: bool = True, processing_time: str = "3 seconds") -> StreamingQuery:
    """Publish every pair of a review and a change of its order within a minute."""
    configure(source.sparkSession)
    pairs = review_pairs(source, dictionary).select(*reviews.JOINED_COLUMNS, "info_offset")
    return _append(pairs, out_path, checkpoint_path, available_now, processing_time)


def order_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The published pairs as a stream; Spark's file log in ``folder`` hides those of unfinished batches."""
    return spark.readStream.schema(ORDER_REVIEW_SCHEMA).parquet(folder)


def start_review_moderation(pairs: DataFrame, blocked: DataFrame, sensitive_terms: list[str], out_path: str,
                            checkpoint_path: str, delay: str = "65 seconds", available_now: bool = True,
                            processing_time: str = "3 seconds") -> StreamingQuery:
    """Grade each review once, with the earliest change of its order.

    A pair is published when the later of its two messages arrives, so a review may be
    the join's bound and delay behind; ``delay`` is the sum of both.  It is graded when
    no further pair of it can come.
    """
    configure(pairs.sparkSession)
    timed = pairs.withColumn("reviewed_at", F.timestamp_millis("ts_ms")).withWatermark("reviewed_at", delay)
    deduped = reviews.dedup_reviews(timed, "reviewed_at")
    graded = reviews.moderate(reviews.to_moderate(deduped), blocked, sensitive_terms).select(*reviews.GRADED_COLUMNS)
    return _append(graded, out_path, checkpoint_path, available_now, processing_time)
