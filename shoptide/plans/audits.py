"""Checks of order amounts: headers against their lines, and line prices against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.operators import cdc, ordering, orders
from shoptide.plans import common
from shoptide.sources.envelope import change_order

MONEY = "decimal(16,2)"


def last_inserts(changes: DataFrame, table: str, **fields) -> DataFrame:
    """One row per id inserted into ``table``: the given fields of its last insert, with its ``corder``."""
    rows = cdc.of_table(changes, table, ["c"]).select(
        V.text("after", "id").alias("id"), *(c.alias(name) for name, c in fields.items()), change_order().alias("corder"))
    return ordering.latest_by(rows.filter(F.col("id").isNotNull()), ["id"], F.col("corder"), [*fields, "corder"])


def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's amount beside the sum of its lines, with orders without lines and lines without an order.

    Lines are summed per order before they meet the orders, so lines without an order id are one row there.
    """
    changes = common.job_input(spark, tables_dir, common.LINE_TABLES, ops=["c"]).changes
    headers = last_inserts(changes, "order_info", amount=V.money("after", "total_amount")).select(
        F.col("id").alias("oid"), "amount")
    lines = last_inserts(changes, "order_detail", order_id=V.text("after", "order_id"), paid=V.money("after", "split_total_amount"))
    sums = lines.groupBy("order_id").agg(F.count("*").alias("line_count"), F.sum("paid").alias("paid"))
    both = headers.join(sums, headers["oid"] == sums["order_id"], "full")

    def money(amount):
        return F.coalesce(amount, F.lit(0)).cast(MONEY)

    header, paid = money(F.col("amount")), money(F.col("paid"))
    status = (F.when(F.col("oid").isNull(), "no_order").when(F.col("line_count").isNull(), "no_lines")
              .when(header != paid, "differs").otherwise("ok"))
    return both.select(F.coalesce("oid", "order_id").alias("order_id"), status.alias("status"),
                       F.coalesce("line_count", F.lit(0)).alias("line_count"), header.alias("header_amount"),
                       paid.alias("lines_amount"), (header - paid).cast(MONEY).alias("difference"))


def order_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's price beside the catalogue price of its SKU at that moment."""
    given = common.job_input(spark, tables_dir, ["order_detail", "sku_info"], snapshot=True)
    lines = last_inserts(
        given.of(["order_detail"]), "order_detail", order_id=V.text("after", "order_id"), sku_id=V.text("after", "sku_id"),
        sku_num=V.integer("after", "sku_num"), order_price=V.money("after", "order_price"))
    lines = lines.withColumnRenamed("corder", "place").withColumn("at", F.col("place.src_ts_ms"))
    deleted = F.col("op") == "d"
    prices = given.of(["sku_info"], snapshot=True).select(
        F.when(deleted, V.text("before", "id")).otherwise(V.text("after", "id")).alias("sku_id"),
        F.col("src_ts_ms").alias("at"), change_order().alias("place"), deleted.alias("gone"),
        F.when(~deleted, V.money("after", "price")).alias("list_price"))
    # A change without a price leaves the last one in force; a delete ends it.
    priced = ordering.last_before(prices.filter("gone OR list_price IS NOT NULL"), lines, "sku_id", ["list_price"])
    return priced.select("id", "order_id", "sku_id", "sku_num", "order_price", "list_price", orders.money_product(
        F.col("sku_num"), F.col("order_price") - F.col("list_price")).alias("overcharge"))
