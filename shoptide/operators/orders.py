"""Order facts: order lines, refund requests, refund payments, order lifecycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.functions.time import utc_date
from shoptide.operators import cdc, ordering
from shoptide.sources.envelope import change_order, image

ORDER_DETAIL_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "date_id", "create_time", "sku_num",
    "split_original_amount", "split_activity_amount", "split_coupon_amount",
    "split_total_amount", "ts_ms",
]
AMOUNT_COLUMNS = [
    "split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount",
]
REVISION_COLUMNS = ["id", "seq", "order_id", "sku_id", "province_id", "activity_id", "coupon_id", "ts_ms", *AMOUNT_COLUMNS]
# The messages of a line's version, in the order that tells versions apart which arrived with one message.
OFFSET_COLUMNS = ["line_offset", "order_offset", "act_offset", "cou_offset"]
REFUND_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time",
    "refund_type_code", "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
    "refund_reason_txt", "refund_num", "refund_amount", "ts",
]
REFUND_SUCCESS_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
    "payment_type_name", "date_id", "callback_time", "refund_num", "refund_amount", "ts_ms",
]
STATUS_TIMES = {
    "paid_ts": "1002",
    "cancelled_ts": "1003",
    "completed_ts": "1004",
    "refund_requested_ts": "1005",
    "refund_completed_ts": "1006",
}


def money_product(quantity: Column, price: Column) -> Column:
    """quantity x price as DECIMAL(16,2) (the raw product is DECIMAL(33,4))."""
    return (quantity.cast("decimal(16,2)") * price).cast("decimal(16,2)")


def order_lines(changes: DataFrame) -> DataFrame:
    """New order lines (inserts of ``order_detail``) with typed fields."""
    lines = cdc.of_table(changes, "order_detail", ["c"])
    sku_num = V.integer("after", "sku_num")
    return lines.select(
        V.text("after", "id").alias("id"),
        V.text("after", "order_id").alias("order_id"),
        V.text("after", "sku_id").alias("sku_id"),
        V.text("after", "sku_name").alias("sku_name"),
        V.long("after", "create_time").alias("create_time"),
        sku_num.alias("sku_num"),
        money_product(sku_num, V.money("after", "order_price")).alias("split_original_amount"),
        V.money("after", "split_activity_amount").alias("split_activity_amount"),
        V.money("after", "split_coupon_amount").alias("split_coupon_amount"),
        V.money("after", "split_total_amount").alias("split_total_amount"),
        F.col("src_ts_ms").alias("ts_ms"),
        F.col("log_offset").alias("line_offset"),
    )


def new_orders(changes: DataFrame) -> DataFrame:
    """New orders (inserts of ``order_info``): id, user and province, as text."""
    orders = cdc.of_table(changes, "order_info", ["c"])
    return orders.select(
        V.text("after", "id").alias("oid"),
        V.text("after", "user_id").alias("user_id"),
        V.text("after", "province_id").alias("province_id"),
        F.col("src_ts_ms").alias("order_ts_ms"),
        F.col("log_offset").alias("order_offset"),
    )


def line_activities(changes: DataFrame) -> DataFrame:
    rows = cdc.of_table(changes, "order_detail_activity", ["c"])
    return rows.select(
        V.text("after", "order_detail_id").alias("act_line_id"),
        V.text("after", "activity_id").alias("activity_id"),
        V.text("after", "activity_rule_id").alias("activity_rule_id"),
        F.col("src_ts_ms").alias("act_ts_ms"),
        F.col("log_offset").alias("act_offset"),
    )


def line_coupons(changes: DataFrame) -> DataFrame:
    rows = cdc.of_table(changes, "order_detail_coupon", ["c"])
    return rows.select(
        V.text("after", "order_detail_id").alias("cou_line_id"),
        V.text("after", "coupon_id").alias("coupon_id"),
        F.col("src_ts_ms").alias("cou_ts_ms"),
        F.col("log_offset").alias("cou_offset"),
    )


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of lines with ids to their orders' inserts."""
    keyed = lines.filter(F.col("id").isNotNull() & F.col("order_id").isNotNull())
    return keyed.join(orders, keyed["order_id"] == orders["oid"], "inner")


def order_detail_facts(changes: DataFrame) -> DataFrame:
    """The 17-column order-line fact with activity and coupon fan-out kept.

    Lines join their order (inner), then every activity and coupon row of the
    line (left).  A line with two activity rows gives two rows; sums must
    reduce to one row per line id first (``one_row_per_line``).
    """
    lo = lines_with_orders(order_lines(changes), new_orders(changes))
    acts = line_activities(changes)
    cous = line_coupons(changes)
    with_act = lo.join(acts, lo["id"] == acts["act_line_id"], "left")
    full = with_act.join(cous, with_act["id"] == cous["cou_line_id"], "left")
    return full.select(*fact_columns(), "act_offset", "cou_offset")


def fact_columns(with_partners: bool = True) -> list[Column]:
    """The fact's 17 columns; without partners the activity and coupon fields are null."""
    partners = [
        F.col(c) if with_partners else F.lit(None).cast("string").alias(c)
        for c in ("activity_id", "activity_rule_id", "coupon_id")
    ]
    return [
        F.col("id"), F.col("order_id"), F.col("user_id"), F.col("sku_id"), F.col("sku_name"),
        F.col("province_id"), *partners,
        utc_date("create_time").alias("date_id"), F.col("create_time"), F.col("sku_num"),
        *[F.col(c) for c in AMOUNT_COLUMNS], F.col("ts_ms"),
    ]


def line_facts(changes: DataFrame) -> DataFrame:
    """Order-line facts reduced to one row per line id.

    The fan-out rows of a line differ only in activity and coupon fields, so
    the reduction skips the partner joins altogether: lines joined to their
    orders, one row per ``(order_id, id)``.  The grouping keys include the
    join key, so the reduction reuses the join's partitioning.
    """
    lo = lines_with_orders(order_lines(changes), new_orders(changes))
    one = lo.dropDuplicates(["order_id", "id"])
    return one.select(*fact_columns(with_partners=False))


def to_json_value(df: DataFrame) -> DataFrame:
    """Publishable rows: one JSON object per row keyed by column name, nulls omitted."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def retract_versions(facts: DataFrame, key: str, order: list[str], amounts: list[str]) -> DataFrame:
    """Emit ``+v1, -v1, +v2, ..., +vn`` for the versions of each key.

    A retraction repeats the previous version with its amounts negated.  The
    signed sum of the emitted rows is each key's latest version.  Adds
    ``sign`` (1 or -1) and ``seq``, the row's place among those of its key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(F.struct(*facts.columns)).over(w)
    place = F.row_number().over(w).cast("bigint") * 2
    staged = facts.select(F.struct(*facts.columns).alias("cur"), prev.alias("prev"), place.alias("place"))
    emitted = staged.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit(-1).alias("sign"), (F.col("place") - 2).alias("seq"), F.col("prev").alias("row")),
                    F.struct(F.lit(1).alias("sign"), (F.col("place") - 1).alias("seq"), F.col("cur").alias("row")),
                ),
                lambda e: e["row"].isNotNull(),
            )
        ).alias("e")
    ).select("e.sign", "e.seq", "e.row.*")
    for a in amounts:
        emitted = emitted.withColumn(a, (F.col(a) * F.col("sign")).cast(facts.schema[a].dataType))
    return emitted


def revision_summary(facts: DataFrame) -> DataFrame:
    """Per line id: versions, emitted rows and net amounts after retraction.

    The signed sum of ``+v1, -v1, ..., +vn`` is the latest version, so the net
    amounts are read from it directly (nulls as zero) with one grouped
    aggregation instead of materialising the retractions.
    """
    version_order = F.struct(
        F.coalesce("act_offset", F.lit(-1)), F.coalesce("cou_offset", F.lit(-1))
    )
    latest = F.max_by(F.struct(*[F.coalesce(F.col(a), F.lit(0).cast("decimal(16,2)")).alias(a) for a in AMOUNT_COLUMNS]), version_order)
    agg = facts.groupBy("id").agg(F.count(F.lit(1)).alias("versions"), latest.alias("_l"))
    return agg.select(
        "id",
        "versions",
        (F.col("versions") * 2 - 1).alias("emitted_rows"),
        *[F.col(f"_l.{a}").cast("decimal(16,2)").alias(f"net_{a}") for a in AMOUNT_COLUMNS],
    )


def all_order_updates_to(changes: DataFrame, code: str) -> DataFrame:
    """Every order update to status ``code``."""
    return cdc.status_updates(changes, "order_info", "order_status", code).select(
        V.text("after", "id").alias("oid"),
        V.text("after", "user_id").alias("o_user_id"),
        V.text("after", "province_id").alias("province_id"),
        change_order().alias("o_corder"),
    )


def order_updates_to(changes: DataFrame, code: str) -> DataFrame:
    """Order updates to status ``code`` reduced to one per order (its latest)."""
    return ordering.latest_by(
        all_order_updates_to(changes, code), ["oid"], F.col("o_corder"), ["o_user_id", "province_id", "o_corder"])


def refund_requests(changes: DataFrame) -> DataFrame:
    rows = cdc.of_table(changes, "order_refund_info", ["c"])
    return rows.select(
        V.text("after", "id").alias("id"),
        V.text("after", "user_id").alias("user_id"),
        V.text("after", "order_id").alias("order_id"),
        V.text("after", "sku_id").alias("sku_id"),
        V.long("after", "create_time").alias("create_time"),
        V.text("after", "refund_type").alias("refund_type_code"),
        V.text("after", "refund_reason_type").alias("refund_reason_type_code"),
        V.text("after", "refund_reason_txt").alias("refund_reason_txt"),
        V.integer("after", "refund_num").alias("refund_num"),
        V.money("after", "refund_amount").alias("refund_amount"),
        F.col("src_ts_ms").alias("ts"),
        change_order().alias("corder"),
    )


def _dict_lookup(dictionary: DataFrame, code_name: str, name_name: str) -> DataFrame:
    return dictionary.select(F.col("dic_code").alias(code_name), F.col("dic_name").alias(name_name))


def order_refund_facts(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Refund requests joined to their orders' updates to 1005 and the dictionary.

    All joins are inner: a refund whose order never reached 1005, or whose type
    or reason code is missing from the dictionary, gives no fact.  One row per
    refund id (the fact table is keyed by it; the last write wins).
    """
    refunds = refund_requests(changes)
    orders = order_updates_to(changes, "1005")
    joined = refunds.join(orders, refunds["order_id"] == orders["oid"], "inner")
    joined = joined.join(_dict_lookup(dictionary, "refund_type_code", "refund_type_name"), "refund_type_code", "inner")
    joined = joined.join(
        _dict_lookup(dictionary, "refund_reason_type_code", "refund_reason_type_name"),
        "refund_reason_type_code",
        "inner",
    )
    facts = joined.withColumn("date_id", utc_date("create_time"))
    cols = [c for c in REFUND_COLUMNS if c != "id"]
    return ordering.latest_by(facts, ["id"], F.col("corder"), cols).select(*REFUND_COLUMNS)


def paid_refunds(changes: DataFrame) -> DataFrame:
    """Refund payments updated to 1602 (paid)."""
    return cdc.status_updates(changes, "refund_payment", "refund_status", "1602").select(
        V.text("after", "id").alias("id"),
        V.text("after", "order_id").alias("order_id"),
        V.text("after", "sku_id").alias("sku_id"),
        V.text("after", "payment_type").alias("payment_type_code"),
        V.long("after", "callback_time").alias("callback_time"),
        V.money("after", "total_amount").alias("refund_amount"),
        F.col("src_ts_ms").alias("ts_ms"),
        change_order().alias("corder"),
    )


def refund_success_versions(payments: DataFrame, requests: DataFrame, updates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Paid refunds joined to their requests, their orders' updates and the payment type names.

    ``version`` orders the rows of a payment: the greatest comes from its last
    payment update, request and order update.
    """
    asked = requests.select(F.col("order_id").alias("r_order_id"), F.col("sku_id").alias("r_sku_id"), "refund_num",
                            F.col("corder").alias("r_corder"))
    joined = payments.join(
        asked, (payments["order_id"] == asked["r_order_id"]) & (payments["sku_id"] == asked["r_sku_id"]), "inner")
    joined = joined.join(updates, joined["order_id"] == updates["oid"], "inner")
    joined = joined.join(_dict_lookup(dictionary, "payment_type_code", "payment_type_name"), "payment_type_code", "inner")
    return joined.select(
        "id", F.col("o_user_id").alias("user_id"), "order_id", "sku_id", "province_id",
        "payment_type_code", "payment_type_name", utc_date("callback_time").alias("date_id"),
        "callback_time", "refund_num", "refund_amount", "ts_ms",
        F.struct("corder", "r_corder", "o_corder").alias("version"),
    )


def latest_refund_successes(versions: DataFrame) -> DataFrame:
    """One row per payment id: its greatest version."""
    cols = [c for c in REFUND_SUCCESS_COLUMNS if c != "id"]
    return ordering.latest_by(versions, ["id"], F.col("version"), cols).select(*REFUND_SUCCESS_COLUMNS)


def refund_success_facts(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Refund payments updated to 1602, joined to their refund request, their
    order's update to 1006 and the payment type name; one row per payment id."""
    requests = ordering.latest_by(
        refund_requests(changes), ["order_id", "sku_id"], F.col("corder"), ["refund_num", "corder"])
    updates = order_updates_to(changes, "1006")
    return latest_refund_successes(refund_success_versions(paid_refunds(changes), requests, updates, dictionary))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per order: when it entered each status and its final status."""
    orders = cdc.of_table(changes, "order_info")
    img = image()
    status = V.text("after", "order_status")
    rows = orders.select(
        V.as_text(V.field(img, "id")).alias("id"),
        V.as_text(V.field(img, "user_id")).alias("user_id"),
        V.as_text(V.field(img, "province_id")).alias("province_id"),
        V.as_text(V.field(img, "order_status")).alias("img_status"),
        status.alias("new_status"),
        "op",
        "src_ts_ms",
        change_order().alias("corder"),
    )
    aggs = [
        F.max_by(F.struct("user_id", "province_id", "img_status"), "corder").alias("_l"),
        F.min(F.when(F.col("op") == "c", F.col("corder"))).alias("_created"),
    ]
    for name, code in STATUS_TIMES.items():
        aggs.append(F.min(F.when(F.col("new_status") == code, F.col("corder"))).alias(f"_{name}"))
    agg = rows.groupBy("id").agg(*aggs)
    return agg.select(
        "id",
        F.col("_l.user_id").alias("user_id"),
        F.col("_l.province_id").alias("province_id"),
        F.col("_created.src_ts_ms").alias("created_ts"),
        *[F.col(f"_{name}.src_ts_ms").alias(name) for name in STATUS_TIMES],
        F.col("_l.img_status").alias("final_status"),
    )
