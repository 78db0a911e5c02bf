"""Keyed fact tables with last-write-wins upserts, without a table format.

Each micro-batch (or batch run) is written to its own folder,
``<table>/batch=<id>``, replacing that folder if it exists, so a replayed
batch rewrites exactly what it wrote before.  Readers take the latest row per
key by an order column.  ``compact`` rewrites the latest rows into a new
folder as an ordinary Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import ordering


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, table_path: str, keys: list[str], order_col: str,
                columns: list[str]) -> DataFrame:
    """The table's current rows: per key, the row with the greatest ``order_col``."""
    rows = spark.read.parquet(table_path)
    return ordering.latest_by(rows, keys, F.col(order_col), columns)


def compact(spark: SparkSession, table_path: str, out_path: str, keys: list[str], order_col: str,
            columns: list[str]) -> str:
    """Write the current rows (with their order) to ``out_path`` as batch 0."""
    cur = read_latest(spark, table_path, keys, order_col, columns + [order_col])
    write_batch(cur, out_path, 0)
    return out_path
