"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import dimensions, orders
from shoptide.session import configure, reuse, reuse_small
from shoptide.sources import envelope, topics

LINE_TABLES = ["order_detail", "order_info"]
REFUND_TABLES = ["order_refund_info", "order_info", "base_dic"]
# Largest code dictionary sent to every task; it has a row for each code in use.
MAX_BROADCAST_CODES = 100_000
SUCCESS_TABLES = ["order_refund_info", "order_info", "refund_payment", "base_dic"]


def start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def shop_changes(spark: SparkSession, tables_dir: str, tables: list[str] | None = None,
                 ops: list[str] | None = None, include_snapshot: bool = False,
                 images: str = envelope.VARIANT) -> DataFrame:
    return envelope.read_changes(spark, tables_dir, tables, ops, include_snapshot, images=images)


def fact_changes(spark: SparkSession, tables_dir: str, tables: list[str], ops: list[str] | None = None) -> DataFrame:
    """Shop changes for fact jobs: the change topic only, row images as text."""
    return shop_changes(spark, tables_dir, tables, ops, images=envelope.TEXT)


class JobInput:
    """The change topics as one job reads them.

    The messages of every table the job needs are selected, collapsed and
    parsed in one scan of each topic and kept once (``session.reuse``); the
    job's branches -- facts, dictionary, reference tables -- all read that
    copy instead of scanning the topics again.  Facts come from the change
    topic only; reference tables also fold the snapshot, and since their
    cells are written back as text the images are then read as variants.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, tables: list[str], ops: list[str] | None = None,
                 include_snapshot: bool = False):
        self.spark = start(spark)
        images = envelope.VARIANT if include_snapshot else envelope.TEXT
        self.changes = reuse(shop_changes(spark, tables_dir, sorted(set(tables)), ops, include_snapshot, images))
        self._dictionary = None

    def of(self, tables: list[str], snapshot: bool = False) -> DataFrame:
        cond = F.col("tbl").isin(list(tables))
        if not snapshot:
            cond = cond & (F.col("topic") == topics.BINLOG)
        return self.changes.filter(cond)

    def reference_cells(self, key_fields: dict[str, str]) -> DataFrame:
        """Current cells of reference tables, folded from snapshot and changes."""
        return dimensions.fold_tables(self.of(list(key_fields), snapshot=True), key_fields)

    def dictionary(self) -> DataFrame:
        """The code dictionary at the end of the change history, kept once:
        the refund jobs look it up twice (type and reason)."""
        if self._dictionary is None:
            codes = reuse_small(dimensions.dictionary(self.reference_cells({"base_dic": "dic_code"})))
            # Facts crowd on a few codes, so they should not be dealt out by them.
            self._dictionary = dimensions.bounded_broadcast(codes, MAX_BROADCAST_CODES)
        return self._dictionary

    def province_names(self) -> DataFrame:
        cells = self.reference_cells({"base_province": "id"})
        return dimensions.table_rows(cells, "base_province", "province_id", ["name"]).withColumnRenamed(
            "name", "province_name")

    def sku_flat(self) -> DataFrame:
        return dimensions.sku_dimension_flat(self.reference_cells(dimensions.SKU_TABLES))

    def line_facts(self) -> DataFrame:
        """Order-line facts, one row per line id."""
        return orders.line_facts(self.of(LINE_TABLES))

    def refund_facts(self) -> DataFrame:
        return orders.order_refund_facts(self.of(REFUND_TABLES), self.dictionary())

    def refund_success_facts(self) -> DataFrame:
        return orders.refund_success_facts(self.of(SUCCESS_TABLES), self.dictionary())


def job_input(spark: SparkSession, tables_dir: str, tables: list[str], snapshot: bool = False,
              ops: list[str] | None = None) -> JobInput:
    return JobInput(spark, tables_dir, tables, ops, snapshot)


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionary as it stands at the end of the change history."""
    return job_input(spark, tables_dir, ["base_dic"], snapshot=True).dictionary()


def province_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_input(spark, tables_dir, ["base_province"], snapshot=True).province_names()


def sku_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_input(spark, tables_dir, list(dimensions.SKU_TABLES), snapshot=True).sku_flat()


def line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line facts, one row per line id."""
    return job_input(spark, tables_dir, LINE_TABLES, ops=["c"]).line_facts()


def refund_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_input(spark, tables_dir, REFUND_TABLES, snapshot=True).refund_facts()


def refund_success_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_input(spark, tables_dir, SUCCESS_TABLES, snapshot=True).refund_success_facts()
