"""Order-sensitive reductions expressed as aggregations.

Spark has no arrival order, so every operator here takes explicit order
columns.  Reductions use ``max_by`` / ``min_by`` aggregates rather than
windows: partial aggregation runs before the shuffle, so a key holding a large
share of the rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the columns of its row with the greatest ``order``."""
    picked = F.max_by(F.struct(*columns), order).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def earliest_by(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the columns of its row with the smallest ``order``."""
    picked = F.min_by(F.struct(*columns), order).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def running_max_before(
    df: DataFrame,
    position: str,
    value: str,
    out: str,
    rows_per_block: int = 1_000_000,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``position``.

    This is a stream's per-record watermark base read back over its log.  It is
    computed as a blocked prefix scan so no task sees more than one block:

    1. one small aggregate fixes a block width giving about ``rows_per_block``
       rows per block;
    2. block maxima (one row per block, so their count is bounded by
       rows / ``rows_per_block``) get an exclusive prefix maximum, which is
       joined back by block;
    3. inside a block a window adds the running maximum of earlier rows.

    ``position`` must be unique (collapse copies first).  ``out`` is null for
    the first row.  ``bounds_from`` may name a cheaper superset of the
    positions (such as the raw topic's offset column) to size the blocks from;
    a superset only makes blocks smaller.
    """
    stats = (bounds_from if bounds_from is not None else df).agg(
        F.min(position).alias("lo"), F.max(position).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["n"] == 0:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    blocks = max(1, -(-n // rows_per_block))
    width = max(1, -(-(hi - lo + 1) // blocks))
    with_block = df.withColumn("_blk", F.floor((F.col(position) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    block_max = with_block.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    prefix = block_max.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    inner = Window.partitionBy("_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_block.withColumn("_inner", F.max(value).over(inner))
    # The prefix table has at most `blocks` rows, a bound fixed above.
    joined = scanned.join(F.broadcast(prefix), "_blk", "left")
    return joined.withColumn(out, F.greatest(F.col("_prev"), F.col("_inner"))).drop("_blk", "_prev", "_inner")


def last_before(events: DataFrame, marks: DataFrame, key: str, columns: list[str], slice_ms: int = 3_600_000) -> DataFrame:
    """``marks`` with ``columns`` of the latest event of the same ``key`` before their ``place``.

    Both sides have a time ``at`` in milliseconds and a ``place``, a struct that starts with
    it and orders them all.  They are dealt out by key and time slice; the last event of
    earlier slices is carried over from one row per slice, so a busy key is never sorted in
    one task.  Marks without ``key`` or without an earlier event get nulls.
    """
    event = F.struct(*columns)
    rest = [c for c in marks.columns if c not in (key, "at", "place")]
    nothing = F.lit(None)
    both = events.select(key, "at", "place", event.alias("event"), nothing.alias("mark")).unionByName(
        marks.select(key, "at", "place", nothing.alias("event"), F.struct(*rest).alias("mark")))
    both = both.withColumn("slice", F.floor(F.col("at") / slice_ms))
    order = Window.partitionBy(key, "slice").orderBy("place")
    here = both.withColumn("event", F.last("event", ignorenulls=True).over(order)).filter(F.col("mark").isNotNull())
    slices = both.groupBy(key, "slice").agg(F.max_by("event", F.when(F.col("event").isNotNull(), F.col("place"))).alias("latest"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "slice", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    found = here.join(carried, [key, "slice"], "left").withColumn("event", F.coalesce("event", "carried"))
    return found.select(key, "at", "mark.*", *(F.col(f"event.{c}").alias(c) for c in columns))
