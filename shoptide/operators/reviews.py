"""Reviews: flattening, joining to order changes, deduplication and moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions import text as T
from shoptide.functions import values as V
from shoptide.functions.time import utc_date
from shoptide.operators import cdc

REVIEW_COLUMNS = [
    "ts_ms", "db", "tbl", "server_id", "op", "id", "user_id", "sku_id", "spu_id", "order_id",
    "appraise", "comment_txt", "nick_name", "create_time", "ds",
]
ORDER_IMAGE_FIELDS = {
    "id": "text", "user_id": "text", "consignee": "text", "order_status": "text",
    "province_id": "text", "total_amount": "money", "create_time": "long", "operate_time": "long",
}
INFO_COLUMNS = [
    "info_op", "info_tm_ms", "info_id", "info_user_id", "info_consignee", "info_order_status",
    "info_province_id", "info_total_amount",
]
JOINED_COLUMNS = REVIEW_COLUMNS[:11] + ["dic_name"] + REVIEW_COLUMNS[11:] + INFO_COLUMNS
MODERATION_COLUMNS = [
    "user_id", "consignee", "ts_ms", "ds", "msg", "is_violation", "violation_grade", "violation_msg",
]

GRADED_COLUMNS = ["order_id", "ts_ms", "user_id", "consignee", "ds", "msg", "is_violation", "violation_grade", "violation_msg"]


def review_changes(changes: DataFrame) -> DataFrame:
    """Every ``comment_info`` change with an after image, flattened.

    ``nick_name`` comes from the image.  Keeps ``log_offset``.
    """
    rows = cdc.of_table(changes, "comment_info").filter(F.col("after").isNotNull())
    return rows.select(
        "log_offset", "ts_ms", "db", "tbl", F.col("server_id").cast("string").alias("server_id"), "op",
        *[V.text("after", c).alias(c) for c in
          ("id", "user_id", "sku_id", "spu_id", "order_id", "appraise", "comment_txt", "nick_name")],
        V.long("after", "create_time").alias("create_time"),
        utc_date("ts_ms").alias("ds"),
    )


def order_row_images(changes: DataFrame) -> DataFrame:
    """Every ``order_info`` change flattened to its row image, with ``op`` and
    ``tm_ms`` (envelope time)."""
    rows = cdc.row_images(cdc.of_table(changes, "order_info"), ORDER_IMAGE_FIELDS)
    return rows.select("log_offset", "op", F.col("ts_ms").alias("tm_ms"), *ORDER_IMAGE_FIELDS.keys())


def join_reviews_to_orders(
    reviews: DataFrame, orders: DataFrame, dictionary: DataFrame, bound_ms: int = 60_000
) -> DataFrame:
    """Each review with every change of its order within ``bound_ms``
    (bounds included), the rating name and ``info_``-prefixed order fields.

    An equi-join on the order id with a range condition: no pair outside
    the order's own changes is ever formed.
    """
    info = orders.select(
        F.col("log_offset").alias("info_offset"),
        F.col("op").alias("info_op"), F.col("tm_ms").alias("info_tm_ms"),
        F.col("id").alias("info_id"), F.col("user_id").alias("info_user_id"),
        F.col("consignee").alias("info_consignee"), F.col("order_status").alias("info_order_status"),
        F.col("province_id").alias("info_province_id"), F.col("total_amount").alias("info_total_amount"),
    )
    cond = (
        (reviews["order_id"] == info["info_id"])
        & (info["info_tm_ms"] >= reviews["ts_ms"] - F.lit(bound_ms))
        & (info["info_tm_ms"] <= reviews["ts_ms"] + F.lit(bound_ms))
    )
    pairs = reviews.join(info, cond, "inner")
    dic = dictionary.select(F.col("dic_code").alias("appraise"), "dic_name")
    return pairs.join(dic, "appraise", "left").select(*JOINED_COLUMNS, "log_offset", "info_offset")


def dedup_reviews(joined: DataFrame, event_time: str | None = None) -> DataFrame:
    """One row per (order_id, ts_ms): the earliest order change, then the
    smallest review id (as a number), then the smallest order message offset.

    On a stream, ``event_time`` names the watermarked column made from ``ts_ms``."""
    order = F.struct(
        F.col("info_tm_ms"), F.col("id").try_cast("decimal(38,0)"), F.col("id"), F.col("info_offset")
    )
    cols = [c for c in JOINED_COLUMNS if c not in ("order_id", "ts_ms")]
    keys = ["order_id", "ts_ms", *([event_time] if event_time else [])]
    picked = joined.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return picked.select("order_id", "ts_ms", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*JOINED_COLUMNS)


def to_moderate(deduped: DataFrame) -> DataFrame:
    """The fields of joined reviews that moderation reads and hands on."""
    return deduped.select(
        "order_id", "user_id", F.col("info_consignee").alias("consignee"), "ts_ms", "ds",
        F.col("comment_txt").alias("msg"), "sku_id",
    )


def moderate(reviews: DataFrame, blocked: DataFrame, sensitive_terms: list[str]) -> DataFrame:
    """Grade reviews.

    * ``P0`` when the last comma segment of the text (trailing commas removed)
      is exactly a blocked term; the flag ``is_violation`` is 1.
    * else ``P1`` when the text contains sensitive terms, matched
      case-insensitively, leftmost-longest, non-overlapping, repeats kept; the
      matches are listed lower-cased and joined by ``", "``.
    * else clean, with empty grade and message.  Null text is clean.

    The blocked list is joined (a lookup on the segment).  The sensitive terms
    are matched with a broadcast Aho-Corasick automaton on Arrow batches.
    """
    from shoptide.operators.enrich import mark_members
    from shoptide.operators.matching import find_terms

    msg = F.col("msg")
    staged = reviews.withColumn("_seg", F.when(msg.isNotNull(), T.last_comma_segment(msg)))
    staged = mark_members(staged, "_seg", blocked, "_blocked")
    staged = find_terms(staged, "msg", sensitive_terms, "_m")
    is_p0 = F.col("_blocked")
    is_p1 = ~is_p0 & (F.size("_m") > 0)
    return staged.select(
        *[c for c in reviews.columns if c != "msg"],
        msg,
        F.when(is_p0, 1).otherwise(0).cast("int").alias("is_violation"),
        F.when(is_p0, "P0").when(is_p1, "P1").otherwise("").alias("violation_grade"),
        F.when(is_p0, F.col("_seg")).when(is_p1, F.array_join("_m", ", ")).otherwise("").alias("violation_msg"),
    )
