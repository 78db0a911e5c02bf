"""Landing, routing rules and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.operators import dimensions as D
from shoptide.plans import common
from shoptide.session import reuse
from shoptide.sources import envelope, lexicons

LANDING_COLUMNS = ["route", "log_offset", "db", "tbl", "op", "ts_ms", "source_ts_ms", "row_id"]
CELL_COLUMNS = ["sink_table", "row_key", "col", "val"]


def landed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change records of the capture: shop changes (route ``changes``)
    and routing-rule changes (route ``rules``); other databases are dropped.
    Each message appears once however many landed copies it has."""
    shop = envelope.read_changes(spark, tables_dir, include_snapshot=True, images=envelope.TEXT).withColumn(
        "route", F.lit("changes"))
    rules = envelope.read_rule_changes(spark, tables_dir).withColumn("route", F.lit("rules"))
    both = shop.unionByName(rules, allowMissingColumns=True)
    key = F.when(F.col("tbl") == "base_dic", "dic_code").when(
        F.col("tbl") == envelope.RULE_TABLE, "source_table").otherwise("id")
    row_id = V.as_text(envelope.image()[key])
    return both.select(
        "route", "log_offset", "db", "tbl", "op", "ts_ms", F.col("src_ts_ms").alias("source_ts_ms"),
        row_id.alias("row_id"),
    )


def change_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw change capture as typed change records (see ``landed_changes``)."""
    common.start(spark)
    return landed_changes(spark, tables_dir)


def rules_at_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.current_rules(envelope.read_rule_changes(spark, tables_dir))


def routing_rules_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing rule in force for each source table at the end of the input."""
    common.start(spark)
    return rules_at_end(spark, tables_dir)


def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop changes routed by the rules at the end of the rule history, so a
    rule created late still covers its table's earlier rows (backfill)."""
    ch = common.shop_changes(spark, tables_dir, include_snapshot=True)
    # The patch fold reads the routed changes twice (cells and deletes).
    return reuse(D.route_changes(ch, rules_at_end(spark, tables_dir)))


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop change classified as a dimension change (with sink table and
    row key) or a fact change."""
    common.start(spark)
    return routed(spark, tables_dir).select("log_offset", "tbl", "op", "route", "sink_table", "row_key")


def dimension_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live dimension cells after patching every routed change in change order."""
    common.start(spark)
    return D.patch_fold(routed(spark, tables_dir)).select(*CELL_COLUMNS)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each dimension row with the time it was valid, to join facts to dimensions as they were."""
    common.start(spark)
    return D.history(routed(spark, tables_dir))


def dimension_replace_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows in replace mode, one cell per column the rule lists."""
    common.start(spark)
    return D.replace_fold(routed(spark, tables_dir)).select(*CELL_COLUMNS)


def fact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop changes of tables without a rule: the input of the fact jobs."""
    return routed(spark, tables_dir).filter(F.col("route") == "fact")


def dictionary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionary as it stands at the end of the change history."""
    common.start(spark)
    return common.dictionary(spark, tables_dir)


def sku_dimension_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live SKU with its SPU, trademark and three category levels."""
    common.start(spark)
    return common.sku_flat(spark, tables_dir)


def lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word list as a set of distinct, trimmed terms."""
    common.start(spark)
    return lexicons.read_lexicon_terms(spark, tables_dir)


def dimension_routing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing as a stream sees it: a rule applies from its arrival on, so
    changes that arrive before their table's rule stay fact changes."""
    common.start(spark)
    ch = common.shop_changes(spark, tables_dir, include_snapshot=True, images=envelope.TEXT)
    routed = D.route_as_of_arrival(ch, envelope.read_rule_changes(spark, tables_dir))
    return routed.select("log_offset", "tbl", "route", "sink_table")
