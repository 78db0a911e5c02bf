"""Change envelopes from the capture: parse, select and order.

An envelope is ``{"before", "after", "source", "op", "ts_ms"}``.  Row images
are read as ``MAP<STRING, VARIANT>`` so each table's columns stay available
without a per-table schema and numbers keep their JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources import topics

# Row images as variants keep each value's JSON type (needed where values are
# written back as text, such as dimension cells); as strings they hold each
# value as written, which typed fact reads need and which parses about twice
# as fast.
IMAGE_TYPE = "MAP<STRING, VARIANT>"
TEXT_IMAGE_TYPE = "MAP<STRING, STRING>"
VARIANT, TEXT = "variant", "text"


def envelope_schema(image_type: str) -> str:
    return (
        f"before {image_type}, after {image_type}, "
        "source STRUCT<db: STRING, table: STRING, ts_ms: BIGINT, file: STRING, pos: BIGINT, "
        "row: INT, server_id: STRING, snapshot: STRING>, "
        "op STRING, ts_ms BIGINT"
    )


ENVELOPE_SCHEMA = envelope_schema(IMAGE_TYPE)
TEXT_ENVELOPE_SCHEMA = envelope_schema(TEXT_IMAGE_TYPE)

SHOP_DB = "retail_shop"
CONFIG_DB = "retail_config"
RULE_TABLE = "table_process"

CHANGE_COLUMNS = [
    "log_offset", "received_at", "db", "tbl", "op", "ts_ms", "src_ts_ms",
    "file", "pos", "server_id", "before", "after",
]


def parsed_once(parsed: Column) -> Column:
    """A parse whose fields may be filtered on: filters are not pushed below an
    explode, where each tested field would parse the message anew."""
    return F.explode(F.array(parsed))


def parse_changes(topic: DataFrame, images: str = VARIANT) -> DataFrame:
    """Typed change rows from a topic of envelopes.

    Columns: ``log_offset, received_at, db, tbl, op, ts_ms`` (envelope time),
    ``src_ts_ms`` (database change time), ``file, pos, server_id``, and the
    ``before`` / ``after`` images.
    """
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA if images == VARIANT else TEXT_ENVELOPE_SCHEMA)
    return topic.select(
        "log_offset", "received_at", parsed_once(env).alias("e")
    ).select(
        "log_offset",
        "received_at",
        F.col("e.source.db").alias("db"),
        F.col("e.source.table").alias("tbl"),
        F.col("e.op").alias("op"),
        F.col("e.ts_ms").alias("ts_ms"),
        F.col("e.source.ts_ms").alias("src_ts_ms"),
        F.col("e.source.file").alias("file"),
        F.col("e.source.pos").alias("pos"),
        F.col("e.source.server_id").alias("server_id"),
        F.col("e.before").alias("before"),
        F.col("e.after").alias("after"),
    )


def change_order() -> Column:
    """The order in which the database made the changes.

    ``(source.ts_ms, source.file, source.pos, log_offset)``: the binlog position
    breaks ties within a second, the topic offset breaks ties between copies.
    """
    return F.struct("src_ts_ms", "file", "pos", "log_offset")


def image() -> Column:
    """The row image of a change: ``after``, or ``before`` when there is no after."""
    return F.coalesce(F.col("after"), F.col("before"))


ROUTING_SCHEMA = "source STRUCT<db: STRING, table: STRING>, op STRING"


def select_messages(topic: DataFrame, db: str, tables: list[str] | None = None,
                    ops: list[str] | None = None) -> DataFrame:
    """Raw messages of ``db`` (and the given tables and ops), read with a
    three-field schema so unwanted messages are dropped before the full parse."""
    head = F.col("_head")
    cond = head["source"]["db"] == F.lit(db)
    if tables is not None:
        cond = cond & head["source"]["table"].isin(list(tables))
    if ops is not None:
        cond = cond & head["op"].isin(list(ops))
    return topic.select("*", parsed_once(F.from_json("value", ROUTING_SCHEMA)).alias("_head")).filter(cond).drop("_head")


def read_changes(
    spark: SparkSession,
    tables_dir: str,
    tables: list[str] | None = None,
    ops: list[str] | None = None,
    include_snapshot: bool = False,
    db: str = SHOP_DB,
    images: str = VARIANT,
) -> DataFrame:
    """Shop changes of the given tables, one row per message, with the
    ``topic`` each came from.

    Messages are selected on their source and op before the copy collapse and
    the full parse, so only wanted messages shuffle and build row images.  The
    snapshot topic's messages (op ``r``) are added when asked for.
    """
    names = [topics.BINLOG] + ([topics.SNAPSHOT] if include_snapshot else [])
    parts = []
    for name in names:
        raw = select_messages(topics.read_topic(spark, tables_dir, name), db, tables, ops)
        if name in topics.TOPICS_WITH_COPIES:
            raw = topics.distinct_messages(raw)
        parts.append(parse_changes(raw, images).withColumn("topic", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing-rule changes (``retail_config.table_process``), one row per message."""
    raw = select_messages(topics.read_topic(spark, tables_dir, topics.RULES), CONFIG_DB, [RULE_TABLE])
    if topics.RULES in topics.TOPICS_WITH_COPIES:
        raw = topics.distinct_messages(raw)
    return parse_changes(raw)
