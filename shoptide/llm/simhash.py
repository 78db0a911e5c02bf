"""SimHash near-duplicate detection over a segment-popcount embedding.

A fingerprint's 32 two-bit segments each hold 0, 1 or 2 set bits.  The Manhattan
distance between two such count vectors is never above the number of differing bits,
so fingerprints within the wanted bit distance are neighbours on the grid of counts.
Splitting the segments into ``distance // 2 + 1`` groups leaves at least one group
where the counts differ by one at most: each fingerprint is joined with its own cell
and the adjacent ones of every group, and the bits are then compared exactly.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import ROW, numbered, set_apart, stage
from shoptide.llm.components import connected_components

SEED = 42
SEGMENTS = 32
_ONES = 0x5555555555555555  # the low bit of every segment


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash, signed, of the word shingles of a text with A-Z lower-cased.

    A bit is set if more than half of the shingles' hashes have it.  A text with fewer
    words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-size]])
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    spans = list(zip(starts.tolist(), (ends[size - 1:] - 1).tolist()))
    for i in range(0, len(spans), 100_000):  # a very long text in parts
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i:i + 100_000]], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(spans)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, one row for each row given; null texts have no words."""
    def batches(it):
        for batch in it:
            found = pa.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "bits"])

    return df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        batches, "doc_id long, bits long")


def near_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints in ``bits`` that differ in 1 to ``distance`` bits.

    A pair may come more than once, in either order.
    """
    groups = distance // 2 + 1
    neighbour = F.shiftrightunsigned("bits", 1)
    both, one = F.col("bits").bitwiseAND(neighbour), F.col("bits").bitwiseXOR(neighbour)
    counts = F.shiftleft(both.bitwiseAND(F.lit(_ONES)), 1).bitwiseOR(one.bitwiseAND(F.lit(_ONES)))
    cells, steps = [], []
    for g in range(groups):
        segments = range(SEGMENTS * g // groups, SEGMENTS * (g + 1) // groups)
        mask = sum(3 << 2 * s for s in segments)
        own = F.col("counts").bitwiseAND(F.lit(_signed(mask)))
        cells.append(F.struct(F.lit(g).alias("g"), own.alias("cell")))
        steps.append(F.struct(F.lit(g).alias("g"), own.alias("cell"), F.lit(0).alias("step")))
        # Of two adjacent cells one has the higher count, so looking upwards finds every pair once.
        steps += [F.when(_field(2, s) == 0, F.struct(F.lit(g).alias("g"), own.bitwiseXOR(
            F.when(_field(1, s) == 0, F.lit(1 << 2 * s)).otherwise(F.lit(_signed(3 << 2 * s)))).alias("cell"),
            F.lit(1).alias("step"))) for s in segments]
    table = distinct.select("bits", counts.alias("counts"))
    home = table.select(F.col("bits").alias("b"), F.inline(F.array(*cells)))
    probes = (table.select(F.col("bits").alias("a"), F.explode(F.array(*steps)).alias("p")).where("p is not null")
              .select("a", "p.g", "p.cell", "p.step"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probes.join(home, ["g", "cell"]).where(close & ((F.col("step") == 1) | (F.col("a") < F.col("b")))).select("a", "b")


def _field(bit: int, segment: int):
    """That bit of a segment's count: 1 for a count of one, 2 for a count of two."""
    return F.col("counts").bitwiseAND(F.lit(_signed(bit << 2 * segment)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _classes(distinct: DataFrame, distance: int) -> DataFrame:
    """``bits`` and ``first`` of the distinct fingerprints with the ``class`` that links join them to."""
    linked = connected_components(near_pairs(distinct.select("bits"), distance))
    return distinct.join(linked, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("class"))


def drop_near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with exactly one row of each group of near duplicates: that of the smallest doc_id.

    A null doc_id comes after all others; of rows that share a doc_id any one may stay.
    """
    named, doc_id, text = set_apart(df, doc_id, text)
    rows = numbered(named)
    marks = fingerprints(rows, shingle, ROW, text).select(F.col("doc_id").alias(ROW), "bits")
    placed = marks.join(rows.select(ROW, F.col(doc_id).alias("doc_id")), ROW)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    distinct = stage(placed.groupBy("bits").agg(F.min(place).alias("first")), "fingerprints")
    kept = _classes(distinct, distance).groupBy("class").agg(F.min("first").alias("first")).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(*named.columns).toDF(*df.columns)


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links, its own included.
    Null, empty and wordless texts share the fingerprint zero.  Rows with a null
    doc_id keep their fingerprint and count as members, but name no component unless
    it has no other.  Repeated rows come back repeated.
    """
    marks = stage(fingerprints(df, shingle, doc_id, text), "fingerprints")
    classes = _classes(marks.groupBy("bits").agg(F.min("doc_id").alias("first")), distance)
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classes.select("bits", "class").join(smallest, "class").select("bits", "component_id")
    return marks.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                                            "component_id")
