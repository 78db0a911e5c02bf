"""A uniform shuffle of a table into shards of exact size.

First a communication matrix is drawn: how many rows each block of the input sends to
each shard, from the hypergeometric distribution that a perfect shuffle would give.
Every block then deals its rows out by a random permutation of its own.  The matrix
also says where in its shard a block's rows arrive, so a second permutation, of each
shard's positions, gives the final slot of a row before it is moved, once, to its place.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import stage

SLOTS_PER_TASK = 1 << 18  # rows of one shard that are moved together


def draw_hypergeometric(rng: np.random.Generator, marked: int, total: int, drawn: int) -> int:
    """Number of marked items among ``drawn`` of ``total``; totals have no upper limit.

    Inverts the distribution around its mode, out to 12 standard deviations.
    """
    low, high = max(0, drawn - (total - marked)), min(drawn, marked)
    if low == high:
        return low
    share = marked / total
    spread = math.sqrt(drawn * share * (1 - share) * (total - drawn) / max(1, total - 1))
    mode = (drawn + 1) * (marked + 1) // (total + 2)
    low, high = max(low, mode - int(12 * spread) - 30), min(high, mode + int(12 * spread) + 30)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log(marked - x) + np.log(drawn - x) - np.log(x + 1) - np.log(total - marked - drawn + x + 1)
    weights = np.cumsum(np.exp((log := np.concatenate([[0.0], np.cumsum(steps)])) - log.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for b, rows in enumerate(block_rows):
        left, others = rows, total
        for s in range(shards):
            matrix[b, s] = draw_hypergeometric(rng, room[s], others, left) if left else 0
            others -= room[s]
            left -= int(matrix[b, s])
            room[s] -= int(matrix[b, s])
        total -= rows
    return matrix


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..size-1, applied to some of its elements.

    Four Feistel rounds over the next even number of bits; values that fall outside
    are sent on until they are inside.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = values.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


@lru_cache(maxsize=2)
def _dealt(seed: tuple[int, int], counts: tuple, first: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Shard and place of arrival of each row of a block, given its row of the matrix."""
    to = np.repeat(np.arange(len(counts)), counts)
    place = np.concatenate([np.arange(n) + f for n, f in zip(counts, first)])
    order = np.random.default_rng(seed).permutation(len(to))
    return to[order], place[order]


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """All rows of ``df`` with their ``shard`` and ``slot`` (from 0, without gaps), moved there in slot order.

    Rows are taken as they are: nulls, repeated rows and any columns are kept, but
    ``shard`` and ``slot`` must be new names.  With fewer rows than shards the last ones
    stay empty.  The rows are staged once, so that counting and dealing see the same
    blocks even when a task is repeated.
    """
    if taken := {shard, slot} & set(df.columns):
        raise ValueError(f"columns {sorted(taken)} exist already; name others")
    inner = [f"c{i}" for i in range(len(df.columns))]  # clear of the names used here
    staged = stage(df.toDF(*inner).withColumn("block", F.spark_partition_id()), "blocks")
    rows = staged.select("block", F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("row"), *inner)
    # One number for each file of the staged table.
    counted = sorted((r["block"], r["file"], r["n"]) for r in
                     rows.groupBy("block", "file").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for *_, n in counted], shards, seed)
    number = {file: i for i, (_, file, _) in enumerate(counted)}
    arrivals = np.cumsum(matrix, axis=0) - matrix
    sizes = matrix.sum(axis=0)
    shared = df.sparkSession.sparkContext.broadcast((number, matrix, arrivals))  # files x shards numbers

    @F.pandas_udf("shard int, slot long")
    def assign(file: pd.Series, row: pd.Series) -> pd.DataFrame:
        numbers, counts, first = shared.value
        to, place = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for name in file.unique():
            mine = (file == name).to_numpy()
            at = numbers[name]
            own_to, own_place = _dealt((seed, at), tuple(counts[at]), tuple(first[at]))
            to[mine], place[mine] = own_to[row[mine]], own_place[row[mine]]
        slot = np.zeros(len(row), np.int64)
        for s in np.unique(to):
            slot[to == s] = permute(place[to == s], int(sizes[s]), seed * shards + int(s))
        return pd.DataFrame({"shard": to.astype(np.int32), "slot": slot})

    placed = rows.select(*inner, assign("file", "row").alias("to")).select(*inner, "to.*")
    moved = placed.repartition("shard", F.floor(F.col("slot") / SLOTS_PER_TASK)).sortWithinPartitions("shard", "slot")
    return moved.toDF(*df.columns, shard, slot)
