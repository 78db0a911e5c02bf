"""Mixing a corpus to target weights over a tree of categories, such as domain, language and source.

A token budget is handed down the tree by weight.  No node gets more than its documents
can give in the allowed number of epochs; what it leaves goes to its siblings first, and
only what all of them together cannot take goes to the branches above.  Each leaf then
spends its budget on whole epochs and, for the rest, on a prefix of a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.common import stage
from shoptide.operators.dimensions import bounded_broadcast

BUCKETS = 4096  # slices of a leaf's seeded order; only one of them is sorted row by row
MAX_BROADCAST_LEAVES = 100_000


def share_out(nodes: DataFrame, parent: list[str], budget: str, weight: str, least: str, room: str, into: str) -> DataFrame:
    """Adds ``into``: each node's part of its parent's ``budget``, by ``weight``, at least ``least`` and at most ``room``.

    All siblings get the same amount for each unit of weight, but for those that reach a
    bound.  Nodes without weight get only their ``least``.
    """
    # As the amount for a unit of weight rises, a node leaves its lower bound at one amount and
    # reaches its upper bound at another; in between, its part grows by its weight.
    w = F.when(F.col(weight) > 0, F.col(weight))
    turn = lambda bound, sign: F.struct(F.coalesce(F.col(bound) / w, F.lit(0.0)).alias("at"), F.coalesce(w * sign, F.lit(0.0)).alias("slope"),
                                        F.when(w.isNull(), 0.0).otherwise(F.col(bound) * -sign).alias("fixed"))
    siblings = Window.partitionBy(*parent)
    upto = siblings.orderBy("_turn.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.col("_least_all") + F.col("_fixed") + F.col("_slope") * F.col("_turn.at")
    amount = (F.when(F.col("_last").isNull(), 0.0)
              .when(F.col("_last.slope") > 1e-9 * F.col("_weight_all"),
                    (F.col(budget) - F.col("_least_all") - F.col("_last.fixed")) / F.col("_last.slope"))
              .otherwise(F.col("_last.at")))
    given = F.greatest(F.col(least), F.least(F.col(room), amount * w))
    return (nodes.select("*", F.posexplode(F.array(turn(least, 1.0), turn(room, -1.0))).alias("_side", "_turn"))
            .withColumn("_least_all", F.sum(F.when(F.col("_side") == 0, F.col(least))).over(siblings))
            .withColumn("_weight_all", F.sum(F.when(F.col("_side") == 0, F.col(weight))).over(siblings))
            .withColumn("_slope", F.sum("_turn.slope").over(upto)).withColumn("_fixed", F.sum("_turn.fixed").over(upto))
            .withColumn("_last", F.max(F.when(spent <= F.col(budget), F.struct(
                F.col("_turn.at").alias("at"), F.col("_slope").alias("slope"), F.col("_fixed").alias("fixed")))).over(siblings))
            .where("_side = 0").withColumn(into, F.when(w.isNull(), F.col(least)).otherwise(given))
            .drop("_side", "_turn", "_least_all", "_weight_all", "_slope", "_fixed", "_last"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column,
                 max_epochs: float, min_epochs: float = 0) -> DataFrame:
    """Adds ``budget`` to ``leaves`` (the levels and ``tokens``).

    ``weights`` has, by level, the weight of a category among its siblings; others weigh
    1.  ``total`` may use ``tokens``, the size of the corpus.  All of it is shared out by
    weight, but every leaf gets ``min_epochs`` of its own tokens at least.
    """
    corpus = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).select(
        F.greatest(total.cast("double"), (F.col("tokens") * min_epochs).cast("double")).alias("total")).first()["total"]
    table = leaves.withColumn("_b0", F.lit(corpus))
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        given = weights.get(level) or {}
        chosen = F.lit(1.0)
        for value, weight in given.items():
            chosen = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(chosen)
        nodes = table.groupBy(*path, f"_b{depth}").agg(
            (F.sum("tokens") * float(min_epochs)).alias("_least"), (F.sum("tokens") * float(max_epochs)).alias("_room")).withColumn("_w", chosen)
        shared = share_out(nodes, [*path[:-1], f"_b{depth}"], f"_b{depth}", "_w", "_least", "_room", f"_b{depth + 1}")
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in path]
        table = table.alias("l").join(shared.alias("r"), same).select("l.*", f"r._b{depth + 1}")
    return table.select(*levels, "tokens", F.col(f"_b{len(levels)}").alias("budget"))


def mix(df: DataFrame, levels: list[str], tokens: str, weights: dict[str, dict[str, float]], total: Column,
        max_epochs: float = 4, min_epochs: float = 0, seed: int = 0, key: str = "doc_id",
        epoch: str = "epoch") -> DataFrame:
    """The rows of the mix: each as often as its leaf's budget has epochs for it, numbered from 0 in ``epoch``.

    Null categories are leaves of their own and null token counts are zero.  Rows that
    share a ``key``, nulls included, enter the last epoch together or not at all; it
    never exceeds the budget.  An empty table gives an empty mix.
    """
    if epoch in df.columns:
        raise ValueError(f"column {epoch} exists already; name another one")
    own = [f"_level{i}" for i in range(len(levels))]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    slice_of = F.shiftright("_place", 51)  # the top 12 of 63 bits
    named = [F.col(f"`{c}`").cast("string").alias(o) for c, o in zip(levels, own)]
    rows = stage(df.select(*named, place.alias("_place"), F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("n")),
                 "mix-sizes")
    slices = stage(rows.groupBy(*own, slice_of.alias("_slice")).agg(F.sum("n").alias("n")), "mix-slices")
    leaves = slices.groupBy(*own).agg(F.sum("n").alias("tokens"))
    by_level = {o: weights.get(c) or {} for c, o in zip(levels, own)}
    plan = leaf_budgets(leaves, own, by_level, total, max_epochs, min_epochs).select(
        *own, F.floor(F.coalesce(F.col("budget") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0)) + 1e-9).alias("_whole"),
        "budget", "tokens")
    plan = stage(plan.select(*own, "_whole", F.greatest(F.col("budget") - F.col("_whole") * F.col("tokens"), F.lit(0.0)).alias("_rest")),
                 "mix-plan")

    def same(left, right):
        return [F.col(f"{left}.{o}").eqNullSafe(F.col(f"{right}.{o}")) for o in own]

    # The slice in which the rest runs out, and what is left for it.
    running = Window.partitionBy(*own).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    small = bounded_broadcast(plan, MAX_BROADCAST_LEAVES)
    cut = (slices.withColumn("_upto", F.sum("n").over(running)).alias("s").join(small.alias("p"), same("s", "p"))
           .where("_upto > _rest and _upto - n <= _rest").groupBy(*[F.col(f"s.{o}").alias(o) for o in own])
           .agg(F.min("_slice").alias("_slice"), F.min_by(F.col("_rest") - F.col("_upto") + F.col("n"), "_slice").alias("_left")))
    cut = stage(cut, "mix-cuts")
    within = Window.partitionBy(*own).orderBy("_place")  # rows of equal place count together
    edge = (rows.alias("r").join(bounded_broadcast(cut, MAX_BROADCAST_LEAVES).alias("c"),
                                 [*same("r", "c"), slice_of == F.col("c._slice")])
            .select("r.*", "_left").withColumn("_upto", F.sum("n").over(within)).where("_upto <= _left")
            .groupBy(*own).agg(F.max("_place").alias("_last")))
    limits = (plan.alias("p").join(cut.alias("c"), same("p", "c"), "left").join(edge.alias("e"), same("p", "e"), "left")
              .select("p.*", F.coalesce(F.col("e._last"), F.shiftleft("c._slice", 51) - 1, F.lit((1 << 63) - 1)).alias("_last")))
    limits = bounded_broadcast(stage(limits, "mix-limits"), MAX_BROADCAST_LEAVES)
    times = F.col("_whole") + F.when(F.col("_place") <= F.col("_last"), 1).otherwise(0)
    inner = [f"c{i}" for i in range(len(df.columns))]  # clear of the names used here
    return (df.select(*[F.col(f"`{c}`").alias(i) for c, i in zip(df.columns, inner)], *named, place.alias("_place")).alias("d")
            .join(limits.alias("p"), same("d", "p")).where(times > 0)
            .select(*[F.col(i).alias(c) for c, i in zip(df.columns, inner)],
                    F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))).alias(epoch)))
