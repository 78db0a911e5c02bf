"""The prefix trie of conversations: which openings they share, and what sharing saves.

Each distinct conversation becomes a path of turn digests, and sorted paths are dealt
to tasks in ranges.  A task starts at its greatest depth: conversations that end there
meet the nodes that survive from below, all lose their last turn, and what is now equal
is one node again, with the sums of its subtree.  Only the nodes on the first and last
path of a range can go on outside it; these few paths are peeled again until one range
holds them all.  So no turn is regrouped more than once however deep the trie is, and
no popular opening gathers its conversations in one task.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import stage

DIGEST = 16
STEP = DIGEST + 4  # a turn on a path: the digest of the conversation up to it, and the turn's length
ROOT = bytes(DIGEST)
RANGE_PATHS = 10_000  # paths that the last range may hold; bounds memory only

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COUNTS = ["conv_id", "depth", "parent_conv_id", *SUMS]
PATHS = "conv_id long, path binary"
NODES = ", ".join(f"{c} long" for c in COUNTS) + ", node binary, parent binary"
OPEN = "path binary, at array<struct<depth: long, conv_id: long, " + ", ".join(f"{s}: long" for s in SUMS) + ">>"


def _chain(batches):
    """Turn each conversation's list of turns into its path."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            before, path = ROOT, []
            for turn in turns or ():
                before = hashlib.md5(before + turn["digest"]).digest()
                path.append(before + turn["size"].to_bytes(4, "big"))
            paths.append(b"".join(path))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary())], ["conv_id", "path"])


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and its path.

    ``turns`` has conv_id, turn, role and text.  Turns go by number, null first, then by
    role and by the digest of both; repeated rows are turns of their own, and a null
    role or text counts as empty.  Turns without a conv_id belong to no conversation.
    ``conversations`` may name further ones, which have no turn.  Other columns are not
    read.  One conversation is one row, as a document is.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["turn"].dataType)
        rows = rows.unionByName(conversations.select("conv_id", none.alias("turn")))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns")).mapInArrow(_chain, PATHS)


def last_node(path="path"):
    """The node at which a path ends."""
    return F.when(F.octet_length(path) > 0, F.substring(path, -STEP, DIGEST)).otherwise(F.lit(ROOT))


def nodes(paths: DataFrame) -> DataFrame:
    """Every node of the trie of ``paths``, one row each.

    ``conv_id`` is the smallest conversation that starts with the node's turns, and with
    ``depth``, the number of these turns, names the node; ``parent_conv_id`` is that of
    its parent, null for the root.  ``n_convs`` counts the conversations that start with
    it, ``n_children`` its children and ``n_leaves`` the childless nodes below, itself
    included.  ``saved_tokens`` adds up, over its subtree, the characters that need not
    be stored again.  ``node`` and ``parent`` are digests of all turns up to there.
    Without conversations there is no node.
    """
    depth = (F.octet_length("path") / STEP).cast("long")
    zero = F.lit(0).cast("long")
    rows = stage(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        "path", F.array(F.struct(depth.alias("depth"), "conv_id", "n_convs", *(zero.alias(s) for s in SUMS[1:]))).alias("at")),
        "paths")
    found = []
    while True:
        n = rows.count()
        whole = n <= RANGE_PATHS
        ranges = rows.repartition(1) if whole else rows.repartitionByRange(1 + n // (20 * RANGE_PATHS), "path")
        peeled = stage(ranges.sortWithinPartitions("path").mapInArrow(partial(_ranges, whole=whole), f"{NODES}, {OPEN}"), "peeled")
        found.append(peeled.where("path is null").drop("path", "at"))
        if whole:
            break
        rows = peeled.where("path is not null").select("path", "at")
    if len(found) == 1:
        return found[0]
    # Nodes that were complete before their parent was find it among those of the later ranges.
    tops = reduce(DataFrame.unionByName, found[1:]).select(F.col("node").alias("parent"), F.col("conv_id").alias("top"))
    return reduce(DataFrame.unionByName, found).join(tops, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top")).drop("top")


def _ranges(batches, whole: bool):
    """Peel each batch of a sorted partition as a range of its own, or all of them as one."""
    ranges = [pa.Table.from_batches(found)] if whole and (found := list(batches)) else map(
        pa.Table.from_batches, ([b] for b in batches))
    schema = pa.schema([*((name, pa.int64()) for name in COUNTS), ("node", pa.binary()), ("parent", pa.binary()),
                        ("path", pa.binary()), ("at", pa.list_(pa.struct([(n, pa.int64()) for n in ["depth", "conv_id", *SUMS]])))])
    for table in ranges:
        if len(table):
            for columns in _peel(table, whole):
                n = len(next(iter(columns.values())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _peel(table: pa.Table, whole: bool):
    """Peel one range of sorted, distinct paths from its greatest depth up to the root.

    Yields the complete nodes of each depth, then what is known of the open ones, which
    lie on the first or last path.
    """
    path = table.column("path").to_pylist()
    shared = np.array([0, *map(_common, path, path[1:])])  # turns in common with the path before
    edges = [] if whole else sorted({0, len(path) - 1})
    along = np.array([[_common(path[e], p) for p in path] for e in edges]).reshape(len(edges), len(path))
    still_open = [[] for _ in edges]

    at = table.column("at").combine_chunks()
    fields = {name: at.flatten().field(name).to_numpy() for name in ["depth", "conv_id", *SUMS]}
    order = np.argsort(-fields["depth"], kind="stable")
    ends_at = -fields["depth"][order]
    ends_row = np.repeat(np.arange(len(path)), np.diff(at.offsets.to_numpy()))[order]
    ends_low, ends_sums = fields["conv_id"][order], np.array([fields[s] for s in SUMS])[:, order]

    rows, low, sums, below = ends_row[:0], ends_low[:0], ends_sums[:, :0], None
    for depth in range(-int(ends_at[0]), -1, -1):
        ended = slice(np.searchsorted(ends_at, -depth), np.searchsorted(ends_at, -depth, "right"))
        rows = np.concatenate([rows, ends_row[ended]])
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        # A node starts at the first path that does not share all its turns with the path before.
        starts = ((shared[rows] < depth) | (rows == 0)) & (np.diff(rows, prepend=-1) != 0)
        first = np.flatnonzero(starts)
        rows = rows[first]
        low = np.minimum.reduceat(np.concatenate([low, ends_low[ended]])[order], first)
        sums = np.add.reduceat(np.concatenate([sums, ends_sums[:, ended]], axis=1)[:, order], first, axis=1)
        done = (along[:, rows] < depth).all(axis=0)
        if below:  # the parents of the nodes one level below are known now
            parent = (np.cumsum(starts) - 1)[np.argsort(order)[below.pop("place")]]
            yield below | {"parent_conv_id": np.ma.array(low[parent], mask=~done[parent])}
        for i in np.flatnonzero(~done).tolist():
            still_open[int(np.argmax(along[:, rows[i]] >= depth))].append(
                {"depth": depth, "conv_id": int(low[i]), **dict(zip(SUMS, sums[:, i].tolist()))})
        sums[2] += sums[1] == 0
        sums[3] += (sums[0] - 1) * np.array([_size(path[r], depth) for r in rows])
        below = {"place": np.flatnonzero(done), "conv_id": low[done], "depth": np.full(done.sum(), depth),
                 **dict(zip(SUMS, sums[:, done])), "node": [_node(path[r], depth) for r in rows[done]],
                 "parent": [_node(path[r], depth - 1) if depth else None for r in rows[done]]}
        # An open node passes on nothing yet, and only marks where its parent starts.
        sums[1] = 1
        sums[:, ~done] = 0
        low = np.where(done, low, np.iinfo(np.int64).max)
    yield {name: values for name, values in below.items() if name != "place"}
    yield {"path": [path[e] for e in edges], "at": still_open}


def _common(a: bytes, b: bytes) -> int:
    """How many turns two paths share.  A digest covers all turns before it, so halving finds the last equal one."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[(middle - 1) * STEP:middle * STEP] == b[(middle - 1) * STEP:middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def _node(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * STEP:][:DIGEST] if depth else ROOT


def _size(path: bytes, depth: int) -> int:
    """The length of the last of the first ``depth`` turns."""
    return int.from_bytes(path[depth * STEP - 4:depth * STEP], "big") if depth else 0
