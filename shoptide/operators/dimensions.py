"""Dimension routing and dimension tables.

Routing rules say which source tables are dimensions, where their rows go
(``sink_table``) and which field keys them (``sink_row_key``).  Dimension
tables are kept as cells ``(sink_table, row_key, col, val)``: a change sets
the non-empty cells of its image, a delete removes the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions import values as V
from shoptide.operators import ordering
from shoptide.session import reuse
from shoptide.sources.envelope import change_order

RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]

# Largest rule set broadcast to every task; rules are configuration, one row
# per source table.
MAX_BROADCAST_RULES = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the
    join strategy to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rule_events(rule_changes: DataFrame) -> DataFrame:
    """Rule messages as events on a source table: ``set`` (r, c, u) or ``d``."""
    is_delete = F.col("op") == "d"
    table = F.when(is_delete, V.text("before", "source_table")).otherwise(V.text("after", "source_table"))
    cols = [F.when(~is_delete, V.text("after", f)).alias(f) for f in RULE_FIELDS if f != "source_table"]
    return rule_changes.select(table.alias("source_table"), "op", "ts_ms", "log_offset", *cols)


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """The rule in force for each source table after all messages, in log order."""
    events = rule_events(rule_changes)
    latest = ordering.latest_by(
        events, ["source_table"], F.col("log_offset"), ["op"] + RULE_FIELDS[1:]
    )
    return latest.filter(F.col("op") != "d").select(*RULE_FIELDS)


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Tag each shop change ``dim`` (its table has a rule) or ``fact``.

    Dimension changes get the rule's ``sink_table`` and ``row_key``, the text
    of the image field the rule names (from ``before`` on a delete).
    """
    r = bounded_broadcast(rules.withColumnRenamed("source_table", "_rule_table"), MAX_BROADCAST_RULES)
    return _tagged(changes, changes.join(r, changes["tbl"] == r["_rule_table"], "left"))


def rule_intervals(rule_changes: DataFrame) -> DataFrame:
    """When each source table's rules were in force: ``[valid_from, valid_to)`` in envelope time.

    Rule messages come before shop changes of the same instant.  The rule topic is
    configuration, small by nature.
    """
    order = Window.partitionBy("source_table").orderBy("ts_ms", "log_offset")
    events = rule_events(rule_changes).withColumn("valid_to", F.lead("ts_ms").over(order))
    return events.filter(F.col("op") != "d").select(*RULE_FIELDS, F.col("ts_ms").alias("valid_from"), "valid_to")


def route_as_of_arrival(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """``route_changes`` by the rule that each table had when the change arrived."""
    r = bounded_broadcast(rule_intervals(rule_changes).withColumnRenamed("source_table", "_rule_table"), MAX_BROADCAST_RULES)
    in_force = (changes["ts_ms"] >= r["valid_from"]) & (r["valid_to"].isNull() | (changes["ts_ms"] < r["valid_to"]))
    return _tagged(changes, changes.join(r, (changes["tbl"] == r["_rule_table"]) & in_force, "left"))


def _tagged(changes: DataFrame, joined: DataFrame) -> DataFrame:
    is_dim = F.col("_rule_table").isNotNull()
    key_image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    row_key = V.as_text(key_image[F.col("sink_row_key")])
    return joined.select(
        *changes.columns,
        F.when(is_dim, "dim").otherwise("fact").alias("route"),
        F.when(is_dim, F.col("sink_table")).alias("sink_table"),
        F.when(is_dim, row_key).alias("row_key"),
        F.when(is_dim, F.col("sink_columns")).alias("sink_columns"),
    )


def cell_changes(routed: DataFrame) -> DataFrame:
    """Cells set by dimension changes: one row per non-empty field of each image."""
    dims = routed.filter((F.col("route") == "dim") & (F.col("op") != "d"))
    exploded = dims.select(
        "sink_table", "row_key", change_order().alias("corder"), F.explode("after").alias("col", "_v")
    )
    return exploded.select(
        "sink_table", "row_key", "col", V.plain_text(F.col("_v")).alias("val"), "corder"
    ).filter(F.col("val").isNotNull() & (F.col("val") != ""))


def delete_markers(routed: DataFrame) -> DataFrame:
    """Per dimension row: the change order of its latest delete."""
    dels = routed.filter((F.col("route") == "dim") & (F.col("op") == "d"))
    return dels.groupBy("sink_table", "row_key").agg(F.max(change_order()).alias("del_order"))


def reduce_cells(cells: DataFrame) -> DataFrame:
    """Latest value of each cell with its change order (partial aggregation first)."""
    return cells.groupBy("sink_table", "row_key", "col").agg(
        F.max_by("val", "corder").alias("val"), F.max("corder").alias("corder")
    )


def reduce_markers(markers: DataFrame) -> DataFrame:
    return markers.groupBy("sink_table", "row_key").agg(F.max("del_order").alias("del_order"))


def live_cells(cells: DataFrame, markers: DataFrame) -> DataFrame:
    """Cells written after their row's latest delete (patch mode).

    Both inputs are already reduced to one row per cell and per row, so the
    join moves aggregated rows only.
    """
    joined = cells.join(markers, ["sink_table", "row_key"], "left")
    alive = F.col("del_order").isNull() | (F.col("corder") > F.col("del_order"))
    return joined.filter(alive).select("sink_table", "row_key", "col", "val")


def patch_fold(routed: DataFrame) -> DataFrame:
    """Dimension cells after applying every routed change in change order."""
    return live_cells(reduce_cells(cell_changes(routed)), delete_markers(routed))


def history(routed: DataFrame) -> DataFrame:
    """Every version of each dimension row with the time it was valid, one row per live cell.

    A version lasts as long as the row's cells stay the same: several changes in one
    millisecond count as one, and a change that alters nothing starts no version.
    ``valid_to`` is exclusive, and null while the version is current.  A version is
    made from its row's boundaries and columns, so the work grows with the result.
    """
    row = ["sink_table", "row_key"]
    cells = cell_changes(routed)
    deletes = routed.filter((F.col("route") == "dim") & (F.col("op") == "d")).select(*row, change_order().alias("corder"))
    columns = reuse(cells.select(*row, "col").distinct())
    ended = deletes.join(columns, row).select(*row, "col", F.lit(None).cast("string").alias("val"), "corder")
    # The last state of each cell in a millisecond, kept where it differs from the one before.
    states = cells.unionByName(ended).groupBy(*row, "col", F.col("corder.src_ts_ms").alias("valid_from")).agg(
        F.max_by(F.struct("val"), "corder").alias("state"))
    before = F.lag("state.val").over(Window.partitionBy(*row, "col").orderBy("valid_from"))
    turns = reuse(states.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("state.val"))).drop("before"))
    versions = turns.select(*row, "valid_from").distinct().withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(*row).orderBy("valid_from")))
    filled = F.last("state", ignorenulls=True).over(Window.partitionBy(*row, "col").orderBy("valid_from"))
    full = versions.join(columns, row).join(turns, [*row, "col", "valid_from"], "left").withColumn("val", filled["val"])
    return full.filter(F.col("val").isNotNull()).select(*row, "valid_from", "col", "val", "valid_to")


def replace_fold(routed: DataFrame) -> DataFrame:
    """Replace mode: each live row is its latest image pruned to ``sink_columns``.

    Listed columns the image lacks, or holds null or empty text for, give a
    null value, so every live row has one cell per listed column.
    """
    dims = routed.filter(F.col("route") == "dim").select(
        "sink_table", "row_key", "op", "after", "sink_columns", change_order().alias("corder")
    )
    latest = ordering.latest_by(dims, ["sink_table", "row_key"], F.col("corder"), ["op", "after", "sink_columns"])
    live = latest.filter(F.col("op") != "d")
    listed = live.select(
        "sink_table", "row_key", "after",
        F.explode(F.split(F.col("sink_columns"), ",")).alias("col"),
    ).withColumn("col", F.trim("col")).filter(F.col("col") != "").dropDuplicates(["sink_table", "row_key", "col"])
    val = V.plain_text(F.col("after")[F.col("col")])
    return listed.select(
        "sink_table", "row_key", "col", F.when(val != "", val).alias("val")
    )


def table_rows(cells: DataFrame, sink_table: str, key_name: str, columns: list[str]) -> DataFrame:
    """Pivot one dimension table's cells into rows with the given columns.

    A conditional aggregate per column (rather than ``pivot``) keeps the plan
    to one grouped aggregation with no distinct-values pass.
    """
    t = cells.filter(F.col("sink_table") == sink_table)
    aggs = [F.max(F.when(F.col("col") == c, F.col("val"))).alias(c) for c in columns]
    return t.groupBy(F.col("row_key").alias(key_name)).agg(*aggs)


def fold_tables(changes: DataFrame, key_fields: dict[str, str]) -> DataFrame:
    """Patch-fold the given source tables on their key fields, without rules.

    Used for lookups of the shop's reference tables; ``sink_table`` is the
    source table name.
    """
    names = list(key_fields)
    t = changes.filter(F.col("tbl").isin(names))
    key_field = F.lit(None).cast("string")
    for name, key in key_fields.items():
        key_field = F.when(F.col("tbl") == name, F.lit(key)).otherwise(key_field)
    key_image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    routed = t.select(
        *t.columns,
        F.lit("dim").alias("route"),
        F.col("tbl").alias("sink_table"),
        V.as_text(key_image[key_field]).alias("row_key"),
    )
    return patch_fold(routed)


SKU_TABLES = {
    "sku_info": "id", "spu_info": "id", "base_trademark": "id",
    "base_category3": "id", "base_category2": "id", "base_category1": "id",
}


SKU_COLUMNS = {
    "sku_info": ["sku_name", "spu_id", "tm_id", "category3_id"],
    "spu_info": ["spu_name"],
    "base_trademark": ["tm_name"],
    "base_category3": ["name", "category2_id"],
    "base_category2": ["name", "category1_id"],
    "base_category1": ["name"],
}


def wide_rows(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of every table in ``cells`` with the given columns, in one
    aggregation keyed by ``(sink_table, row_key)``."""
    aggs = [F.max(F.when(F.col("col") == c, F.col("val"))).alias(c) for c in columns]
    return cells.groupBy("sink_table", "row_key").agg(*aggs)


def sku_dimension_flat(cells: DataFrame) -> DataFrame:
    """Every live SKU with its SPU, trademark and three category levels.

    A link to a missing row leaves that level and the levels above it null;
    the SKU stays.  The six reference tables are pivoted in one aggregation,
    kept once (they are dimension-sized) and joined with left joins.
    """
    from shoptide.session import reuse_small

    columns = sorted({c for cols in SKU_COLUMNS.values() for c in cols})
    wide = reuse_small(wide_rows(cells, columns))

    def rows(table: str, key: str, renames: dict[str, str] | None = None) -> DataFrame:
        picked = wide.filter(F.col("sink_table") == table).select(
            F.col("row_key").alias(key), *[F.col(c).alias((renames or {}).get(c, c)) for c in SKU_COLUMNS[table]]
        )
        return picked

    sku = rows("sku_info", "sku_id")
    spu = rows("spu_info", "spu_id")
    tm = rows("base_trademark", "tm_id")
    c3 = rows("base_category3", "category3_id", {"name": "category3_name"})
    c2 = rows("base_category2", "category2_id", {"name": "category2_name"})
    c1 = rows("base_category1", "category1_id", {"name": "category1_name"})
    out = sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(c3, "category3_id", "left")
    out = out.join(c2, "category2_id", "left").join(c1, "category1_id", "left")
    return out.select(
        "sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
        "category2_id", "category2_name", "category1_id", "category1_name",
    )


def dictionary(cells: DataFrame) -> DataFrame:
    """The code dictionary: ``dic_code, dic_name`` of every live code."""
    return table_rows(cells, "base_dic", "dic_code", ["dic_name"])
