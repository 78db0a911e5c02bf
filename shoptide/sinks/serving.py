"""Serving tables: summary rows partitioned by ``cur_date``.

Batch writes overwrite only the dates they carry (dynamic partition
overwrite), so rerunning a job for a day replaces that day and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_serving(df: DataFrame, path: str, partition_col: str = "cur_date", fmt: str = "parquet") -> None:
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .format(fmt)
       .save(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Rows as JSON objects keyed by column name, nulls omitted (a topic's values)."""
    from pyspark.sql import functions as F

    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(path)
