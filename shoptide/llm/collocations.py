"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Phrases are counted length by length into one stream of counts per length.  The
streams are then merge-joined twice: in the order of their first words, which gives
what stands left of every cut, and in the order of their last words, which gives what
stands right of it.  The same two orders give each phrase its commonest extension.
Counts are exact and no table of phrases is held in memory.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.common import slices, stage

# What a byte is: part of a word, a blank between words, or the end of a piece that no phrase crosses.
IN_WORD, BLANK, PIECE_END = 0, 1, 2
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(b" \t")] = BLANK
BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = PIECE_END
LOWER = bytes(range(256)).lower()

SPAN_BYTES = 1 << 21  # text counted at once; bounds memory only
# Marks of the phrases found frequent, as bits.  Phrases that share a mark are only
# counted in vain, so the size bounds the broadcast and does not change results.
MARKS = 1 << 26
MARK_STEP = 1_000_003


def _spans(text: bytes):
    """Cut a text into spans that end where a piece ends."""
    ends = np.flatnonzero(BYTE_KINDS[np.frombuffer(text, np.uint8)] == PIECE_END) + 1
    at = 0
    while at < len(text):
        i = np.searchsorted(ends, at + SPAN_BYTES, "right")
        if i and ends[i - 1] > at:
            end = int(ends[i - 1])
        else:  # one piece longer than a span
            end = int(ends[i]) if i < len(ends) else len(text)
        yield text[at:end]
        at = end


def _phrases(text: bytes, size: int, marks: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases of ``size`` words and their counts; without words, how many words there are."""
    data = np.frombuffer(text, np.uint8)
    kinds = BYTE_KINDS[data]
    inside = kinds == IN_WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if size == 0 or len(starts) < size:
        return pa.array([""] if len(starts) and not size else [], pa.string()), np.array([len(starts)][:1 - size])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    coded = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    word, vocabulary = coded.indices.to_numpy(), coded.dictionary
    piece = np.cumsum(kinds == PIECE_END)[starts]
    at = np.flatnonzero(piece[:len(piece) - size + 1] == piece[size - 1:])
    if marks is not None:
        sums = np.array([zlib.crc32(w.encode()) for w in vocabulary.to_pylist()], np.int64)[word]
        mark = reduce(lambda m, i: (m * MARK_STEP + sums[i:len(sums) - size + 2 + i]) % MARKS, range(size - 1), 0)
        frequent = (marks[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 > 0
        at = at[frequent[at] & frequent[at + 1]]
    code = word[at].astype(np.int64)
    for i in range(1, size):
        code = np.unique(code * len(vocabulary) + word[at + i], return_inverse=True)[1]
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    parts = [vocabulary.take(pa.array(word[at[first] + i])) for i in range(size)]
    return pc.binary_join_element_wise(*parts, " "), counts


def _count(docs: DataFrame, size: int, least: int, marks) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times or more in their group."""
    def batches(it):
        for batch in slices(it, 1):
            groups = batch.column(0)
            for group in pc.unique(groups):
                texts = batch.column(1).filter(pc.equal(groups, group)).cast(pa.binary())
                for span in _spans(b"\n".join(texts.to_pylist()).translate(LOWER)):
                    phrases, counts = _phrases(span, size, None if marks is None else marks.value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(group, len(phrases)), phrases, pa.array(counts, pa.int64())], ["grp", "phrase", "a"])

    return (docs.mapInArrow(batches, "grp string, phrase string, a long").groupBy("grp", "phrase")
            .agg(F.sum("a").alias("a")).where(F.col("a") >= least).withColumn("size", F.lit(size)))


def _marks(phrases: DataFrame):
    """A broadcast bit for every phrase, for the count of phrases one word longer."""
    mark = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"),
                       lambda m, w: (m * MARK_STEP + F.crc32(w)) % MARKS) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")).collect()
    marks = np.zeros(MARKS // 8, np.uint8)
    for part, bits in rows:
        marks[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(marks)


def phrase_counts(docs: DataFrame, longest: int, least: int, text: str = "text", group: str = "lang",
                  no_group: str = "und") -> DataFrame:
    """All phrases of up to ``longest`` words that a group holds ``least`` times or more: grp, phrase, a, size.

    The phrase of no words counts the words.  A phrase can only be frequent if its
    first and its last words are, so those of each length narrow the next one.
    """
    docs = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(no_group)).alias("grp"),
                       F.coalesce(text, F.lit("")).alias("text"))
    marks, found = None, []
    for size in range(longest + 1):
        found.append(stage(_count(docs, size, least, marks), f"phrases-{size}"))
        if 0 < size < longest:
            marks = _marks(found[-1])
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000,
                 text: str = "text", group: str = "lang", no_group: str = "und") -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each group.

    A phrase that occurs a times is cut in two wherever it can be; a cut into parts
    that occur l and r times scores a * a / (l * r) millionths, rounded down, and the
    weakest cut counts (of equal ones the first).  A phrase is left out when a longer
    one that contains it has at least ``absorbed`` percent of its occurrences.

    Returns the group, rank, phrase, a, l, r, n (words in the group) and score of the
    ``top`` phrases by score, then a, then phrase.  Rows without a group form the group
    ``no_group``; null and empty texts have no words, repeated rows count each time,
    and an empty table gives an empty result.  Other columns are not read.
    """
    counts = phrase_counts(docs, longest, least, text, group, no_group)
    found = counts.where("size > 1")

    def part(name: str, size) -> DataFrame:
        same = counts.where(F.col("size") == size)
        return same.select("grp", F.col("phrase").alias(name), F.col("a").alias(f"{name}_a")).hint("merge")

    for k in range(1, longest):  # in the order of first words, then in that of last words
        found = found.withColumn(f"first{k}", F.substring_index("phrase", " ", k)).join(
            part(f"first{k}", k), ["grp", f"first{k}"], "left")
        found = found.withColumn(f"last{k}", F.substring_index("phrase", " ", -k)).join(
            part(f"last{k}", k), ["grp", f"last{k}"], "left")
    cuts = []
    for size in range(2, longest + 1):
        for k in range(1, size):
            left, right = F.col(f"first{k}_a"), F.col(f"last{size - k}_a")
            cuts.append(F.when(F.col("size") == size, F.struct(
                F.expr(f"1000000BD * a * a div (cast(first{k}_a as decimal(19)) * last{size - k}_a)").alias("score"),
                F.lit(k).alias("k"), left.alias("l"), right.alias("r"))))
    longer = counts.where("size > 2").select("grp", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    longer = longer.groupBy("grp", "phrase").agg(F.max("a").alias("longer_a")).hint("merge")
    kept = found.select("grp", "phrase", "a", F.array_min(F.filter(F.array(*cuts), F.isnotnull)).alias("cut")).join(
        longer, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("longer_a") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("grp", F.col("a").alias("n"))
    return best.join(words, "grp").select(F.col("grp").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
