"""The live log-cleaning job: good lines, page events and bad lines, each to its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.operators import traffic
from shoptide.session import configure
from shoptide.sinks import keyed
from shoptide.sources import app_log

CLEAN, PAGES, BAD = "clean_log", "page_log", "bad_log"
ANCHORS = "visitor_anchors"
TASK_LINES = 50_000  # lines that one task parses and keeps, about


def start_log_cleaning(source: DataFrame, folder: str, checkpoint_path: str, available_now: bool = True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Write good lines with repaired new-visitor flags, those with a page once more, and bad lines unchanged.

    The day that a device's flags are judged by comes from its first line to arrive and
    is kept in a table of its own beside the outputs, one row per device.  A busy device
    is thereby a join key that can be split, not a group in one task.  Every micro-batch
    has its folder in each table, so a batch redone after a failure writes the same rows
    once.  Lines are dealt out before they are parsed and kept, as a large file may
    otherwise be the work of one task.
    """
    spark = configure(source.sparkSession)

    def clean(lines: DataFrame, batch_id: int) -> None:
        dealt = lines.repartition(lines.count() // TASK_LINES + 1, "log_offset")
        batch = app_log.parse_log_lines(dealt).persist()
        found = traffic.visitor_anchors(batch.filter("good"), ["log_offset"])
        if batch_id:
            known = _anchors(spark, folder).filter(F.col("batch") < batch_id)
            found = found.join(known, "_amid", "left_anti")
        keyed.write_batch(found, f"{folder}/{ANCHORS}", batch_id)
        anchors = _anchors(spark, folder).filter(F.col("batch") <= batch_id).drop("batch")
        cleaned = traffic.with_anchors(batch.withColumn("was_new", F.col("is_new")), anchors)
        text = F.when(F.col("is_new") != F.col("was_new"), traffic.with_flag_in_text("value", "is_new")).otherwise(F.col("value"))
        good = cleaned.filter("good").withColumn("value", text).drop("good", "was_new").persist()
        keyed.write_batch(good.drop("has_page"), f"{folder}/{CLEAN}", batch_id)
        keyed.write_batch(good.filter("has_page").drop("has_page"), f"{folder}/{PAGES}", batch_id)
        keyed.write_batch(batch.filter("NOT good").select("log_offset", "received_at", "value"), f"{folder}/{BAD}", batch_id)
        good.unpersist()
        batch.unpersist()

    writer = source.writeStream.foreachBatch(clean).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def _anchors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("_amid STRING, anchor_day BIGINT, batch BIGINT").parquet(f"{folder}/{ANCHORS}")


def outputs(spark: SparkSession, folder: str) -> DataFrame:
    """What the three outputs hold, one row per record, with the ``output`` it is in."""
    def rows(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}").withColumn("output", F.lit(name))

    bad = rows(BAD).select("*", *(F.lit(None).cast(t).alias(c) for c, t in [("mid", "string"), ("ts", "bigint"), ("is_new", "string")]))
    columns = ["output", "log_offset", "mid", "ts", "is_new", "value"]
    return rows(CLEAN).select(columns).unionByName(rows(PAGES).select(columns)).unionByName(bad.select(columns))
