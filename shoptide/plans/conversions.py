"""Local-time conversion over the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.time import DATE_FORMAT, DATETIME_FORMAT, local_text_to_epoch_ms, ms_to_text
from shoptide.plans import common


def local_time_to_epoch(spark: SparkSession, tables_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Local date and date-time text at a fixed zone, converted to epoch ms.

    Every order line's creation time is written as local text at ``tz`` (as
    the shop's database shows it) and read back: ``local_datetime`` converts
    to the instant truncated to the second, ``local_date`` to the zone's
    midnight of that day.  Both columns round-trip with the text columns.
    """
    common.start(spark)
    lines = common.line_facts(spark, tables_dir).select("id", "create_time")
    text = lines.select(
        "id", "create_time",
        ms_to_text("create_time", DATETIME_FORMAT, tz).alias("local_datetime"),
        ms_to_text("create_time", DATE_FORMAT, tz).alias("local_date"),
    )
    return text.select(
        "id", "create_time", "local_datetime",
        local_text_to_epoch_ms(F.col("local_datetime"), tz).alias("datetime_epoch_ms"),
        "local_date",
        local_text_to_epoch_ms(F.col("local_date"), tz).alias("date_epoch_ms"),
    )
