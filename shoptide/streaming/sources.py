"""Topic streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "log_offset BIGINT, log_partition INT, received_at TIMESTAMP, value STRING"


def topic_files_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic kept as Parquet files in ``folder``, read as a stream
    (earliest first, files in arrival order)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def topic_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed topic table read as a stream, whether it is one file or a folder of them."""
    # Spark streams a single file only where a pattern finds it.
    return topic_files_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic from its earliest offset, in the landed-topic columns.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(
        F.col("offset").alias("log_offset"), F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"),
    )
