"""Incrementally merged dimension tables.

A store version holds two tables:

* ``cells``   -- ``sink_table, row_key, col, val, corder``: the latest value of
  each cell and the change order that wrote it;
* ``markers`` -- ``sink_table, row_key, del_order``: each row's latest delete.

Merging a batch unions it with the store and reduces again, so the result
depends neither on how changes are batched nor on replays: a replayed batch
brings the same change orders and changes nothing, and a late change older
than a cell's value or a row's delete loses.  Every merge writes a new
version folder (compaction into a new location); cells hidden by a later
delete are dropped there, while the markers stay so older values cannot
return.  Only the rows a batch touches are re-aggregated; the rest of the
store is copied forward without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import dimensions as D


def batch_parts(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return D.reduce_cells(D.cell_changes(routed)), D.delete_markers(routed)


# Largest number of dimension rows a batch may touch for the keyed merge; a
# larger batch re-aggregates the whole store instead (same result).
MAX_TOUCHED_ROWS = 5_000_000


def _keep_live(cells: DataFrame, markers: DataFrame) -> DataFrame:
    return cells.join(markers, ["sink_table", "row_key"], "left").filter(
        F.col("del_order").isNull() | (F.col("corder") > F.col("del_order"))
    ).drop("del_order")


def merge(store_cells: DataFrame | None, store_markers: DataFrame | None,
          routed_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one routed batch into a store version.

    Only the dimension rows the batch touches are re-aggregated: their keys
    (bounded by the batch) are broadcast to split the store without
    shuffling it, and rows the batch does not touch are carried over as they
    are.  When a batch touches more rows than ``MAX_TOUCHED_ROWS`` the whole
    store is re-aggregated instead.
    """
    cells, markers = batch_parts(routed_batch)
    if store_cells is None:
        return _keep_live(cells, markers), markers
    keys = ["sink_table", "row_key"]
    touched = cells.select(*keys).unionByName(markers.select(*keys)).distinct()
    if touched.limit(MAX_TOUCHED_ROWS + 1).count() > MAX_TOUCHED_ROWS:
        all_cells = D.reduce_cells(store_cells.unionByName(cells))
        all_markers = D.reduce_markers(store_markers.unionByName(markers))
        return _keep_live(all_cells, all_markers), all_markers
    hot = F.broadcast(touched)
    old_cells = store_cells.join(hot, keys, "left_semi")
    old_markers = store_markers.join(hot, keys, "left_semi")
    new_cells = D.reduce_cells(old_cells.unionByName(cells))
    new_markers = D.reduce_markers(old_markers.unionByName(markers))
    kept = store_cells.join(hot, keys, "left_anti").unionByName(_keep_live(new_cells, new_markers))
    all_markers = store_markers.join(hot, keys, "left_anti").unionByName(new_markers)
    return kept, all_markers


def write_version(cells: DataFrame, markers: DataFrame, path: str) -> str:
    cells.write.mode("overwrite").parquet(f"{path}/cells")
    markers.write.mode("overwrite").parquet(f"{path}/markers")
    return path


def read_version(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/cells"), spark.read.parquet(f"{path}/markers")


def merge_into(spark: SparkSession, store_path: str | None, routed_batch: DataFrame, out_path: str) -> str:
    """Merge one routed batch into the version at ``store_path`` (or an empty
    store) and write the result as a new version at ``out_path``."""
    if store_path is None:
        cells, markers = merge(None, None, routed_batch)
    else:
        c, m = read_version(spark, store_path)
        cells, markers = merge(c, m, routed_batch)
    return write_version(cells, markers, out_path)


def live(spark: SparkSession, path: str) -> DataFrame:
    cells, markers = read_version(spark, path)
    return D.live_cells(cells, markers)


def write_tables(cells: DataFrame, path: str) -> None:
    """Write live dimension cells as one folder per sink table
    (``<path>/sink_table=<name>``): a sink table appears on its first write,
    and a rerun replaces only the tables it carries."""
    (cells.select("sink_table", "row_key", "col", "val").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("sink_table").parquet(path))


def read_table(spark: SparkSession, path: str, sink_table: str, key_name: str, columns: list[str]) -> DataFrame:
    """One dimension table's current rows, pivoted to ``columns`` (partition pruning on the sink table)."""
    from pyspark.sql import functions as F

    cells = spark.read.parquet(path).filter(F.col("sink_table") == sink_table)
    return D.table_rows(cells, sink_table, key_name, columns)
