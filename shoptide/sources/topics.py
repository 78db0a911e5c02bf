"""Landed topics: one row per landed message.

Every topic table has ``log_offset`` (position in the topic, rising with
arrival), ``log_partition``, ``received_at`` and ``value`` (the message text).
A landing retry may write a message twice; the copies share ``log_offset`` and
are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ["log_offset", "log_partition", "received_at", "value"]

APP_LOG = "app_log"
BINLOG = "binlog_rows"
SNAPSHOT = "snapshot_rows"
RULES = "rule_changes"
LEXICONS = "lexicons"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the warehouse's landing folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table as it was landed."""
    return read_table(spark, tables_dir, name).select(*TOPIC_COLUMNS)


# Topics that may hold re-landed copies of a message.  Copies share their
# log_offset and are equal in every column; the other topics never repeat an
# offset.
TOPICS_WITH_COPIES = {BINLOG}


def distinct_messages(raw: DataFrame) -> DataFrame:
    """Collapse copies on the raw message columns.

    Copies are equal in every column, so a plain ``distinct`` is exact.  It is
    a hash aggregate keyed on the raw columns with partial aggregation before
    the shuffle, and two branches of one plan that read the same messages
    share its exchange.
    """
    return raw.distinct()
