"""Landing the change capture: typed change records partitioned by source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.sources import envelope


def typed_records(changes: DataFrame) -> DataFrame:
    """Change records with the envelope's fields as columns and the row images
    kept as JSON text, ready for Parquet."""
    return changes.select(
        "log_offset", "received_at", "db", "tbl", "op", "ts_ms", "src_ts_ms", "file", "pos", "server_id",
        F.to_json("before").alias("before"), F.to_json("after").alias("after"),
    )


def write_changes(changes: DataFrame, path: str) -> None:
    """Shop changes partitioned by source table, so each fact and dimension job
    reads only its tables; a rerun replaces only the tables it carries."""
    (typed_records(changes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tbl").parquet(path))


def write_rules(rule_changes: DataFrame, path: str) -> None:
    typed_records(rule_changes).write.mode("overwrite").parquet(path)


def not_landed(changes: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One row per offset of a micro-batch, without those that batches before it wrote to ``path``.

    Only the offset column is read back, and of it only the row groups that overlap
    the range of the batch."""
    once = changes.dropDuplicates(["log_offset"])
    low, high = changes.agg(F.min("log_offset"), F.max("log_offset")).first()
    if batch_id == 0 or low is None:
        return once
    landed = changes.sparkSession.read.schema("log_offset BIGINT, batch BIGINT").parquet(path).filter(
        (F.col("batch") < batch_id) & F.col("log_offset").between(low, high))
    return once.join(landed.select("log_offset"), "log_offset", "left_anti")


def read_landed(spark, path: str, tables: list[str] | None = None) -> DataFrame:
    """Landed changes of the given tables (partition pruning on ``tbl``), with
    the row images parsed back to ``MAP<STRING, VARIANT>``."""
    df = spark.read.parquet(path)
    if tables is not None:
        df = df.filter(F.col("tbl").isin(list(tables)))
    return df.withColumn("before", F.from_json("before", envelope.IMAGE_TYPE)).withColumn(
        "after", F.from_json("after", envelope.IMAGE_TYPE))
