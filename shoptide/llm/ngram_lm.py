"""Scoring documents with a word-pair language model held in Elias-Fano tries.

The corpus is cut into blocks of about a million words.  A block sends each of its
distinct words and word pairs once, with its count in the training documents, to a shard
chosen by the hash of the word or of both words.  A shard merges the counts of all blocks
into a trie: sorted words, sorted contexts and, for each context, its successors, all as
Elias-Fano coded monotone sequences in one memory-mapped file, with a quantised count for
each pair.  It answers every block's pairs by searching among the successors of their
context.  The successors of a context are spread over all shards, so each shard also sends
how many it has to the shard of the context's word, which adds them up.  The blocks turn
counts into probabilities and add up the scores of their documents.

However common a word or pair is, each block sends it once, and no shard holds all pairs of a word.
"""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import slices, stage

BLOCK_WORDS = 1 << 20
SHARD_WORDS = 1 << 20   # words of the corpus for each shard
END = b"\n"             # closes a document and opens the next; no word can equal it
DISCOUNT = 0.75         # taken from each pair's count and given to unseen pairs
STEP = 1 / 32           # of a quantised log10 count
ADDED = 0.1             # added to each word's count


class EliasFano:
    """A sorted sequence of distinct integers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, keep):
        """``keep`` stores an array and returns it as read later, for example memory-mapped."""
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = max(0, (top // max(1, self.n)).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        size = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.low_bits <= np.iinfo(t).bits)
        self.low = keep(low.astype(size))
        self.buckets = int(high[-1]) + 1 if self.n else 0
        unary = np.ones((self.n + self.buckets) // 64 * 64 + 64, np.uint8)  # a zero ends each bucket
        unary[self.n + self.buckets:] = 0
        unary[np.arange(self.buckets) + np.searchsorted(high, np.arange(self.buckets), side="right")] = 0
        self.unary = keep(np.packbits(unary, bitorder="little").view("<u8"))
        self.zeros = keep(np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.unary).astype(np.int64))]))

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """Elements up to and including a bucket: the position of its zero, less the zeros before."""
        word = np.searchsorted(self.zeros, bucket, side="right") - 1
        rank = bucket - self.zeros[word]
        bits = ~self.unary[word]
        at = np.zeros(len(bucket), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word around the zero looked for
            below = np.bitwise_count(bits >> at & np.uint64((1 << width) - 1)).astype(np.int64)
            further = rank >= below
            rank -= np.where(further, below, 0)
            at += np.where(further, np.uint64(width), np.uint64(0))
        return word * 64 + at.astype(np.int64) - bucket

    def find(self, values: np.ndarray) -> np.ndarray:
        """Positions of the values, or -1: successor search among the equals in the high bits."""
        out = np.full(len(values), -1, np.int64)
        high = values >> np.uint64(self.low_bits)
        inside = np.flatnonzero(high < np.uint64(self.buckets))
        if not len(inside):
            return out
        bucket, low = high[inside].astype(np.int64), values[inside] & np.uint64((1 << self.low_bits) - 1)
        stop = self._bucket_end(bucket)
        first = np.where(bucket > 0, self._bucket_end(np.maximum(bucket - 1, 0)), 0)
        left, right = first, stop
        while np.any(open_ := left < right):
            middle = (left + right) // 2
            less = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
        hit = (left < stop) & (self.low[np.minimum(left, self.n - 1)] == low)
        out[inside[hit]] = left[hit]
        return out


class Trie:
    """Successors of contexts with quantised counts, in one memory-mapped file."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, file):
        def keep(array):
            file.seek(0, os.SEEK_END)
            start = file.seek(-(-file.tell() // 8) * 8)
            file.write(array.tobytes())
            file.flush()
            return np.memmap(file, array.dtype, "r", start, array.shape) if array.size else array

        vocabulary, word = np.unique(words, return_inverse=True)
        known, context = np.unique(contexts, return_inverse=True)
        self.width = np.uint64(max(1, len(vocabulary)))
        keys, pair = np.unique(context.astype(np.uint64) * self.width + word.astype(np.uint64), return_inverse=True)
        count = np.bincount(pair, weights=counts, minlength=len(keys))
        owner = (keys // self.width).astype(np.int64)
        self.words, self.contexts, self.pairs = (EliasFano(x, keep) for x in (vocabulary, known, keys))
        self.codes = keep(quantise(count - DISCOUNT))
        self.successors = known, np.bincount(owner, minlength=len(known))

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Codes of each pair's discounted count."""
        context, word = self.contexts.find(contexts), self.words.find(words)
        both = (context >= 0) & (word >= 0)
        pair = np.full(len(words), -1, np.int64)
        pair[both] = self.pairs.find(context[both].astype(np.uint64) * self.width + word[both].astype(np.uint64))
        own = np.full(len(words), 255, np.uint8)
        own[pair >= 0] = self.codes[pair[pair >= 0]]
        return own


def quantise(count: np.ndarray) -> np.ndarray:
    """One byte for a discounted count, rounded down so that sums of shares stay below one; 255 is none."""
    return np.minimum(np.floor(np.log10(count / (1 - DISCOUNT)) / STEP + 1e-9), 254).astype(np.uint8)


_COUNT = np.append((1 - DISCOUNT) * 10.0 ** (STEP * np.arange(255)), 0.0)

_STREAM = "block long, doc_ids array<long>, sizes array<int>, held_out array<boolean>, ids binary, words binary"
_STREAM_IDS = 4  # place of ``ids``
_COUNTS = "shard int, block long, kind int, contexts binary, words binary, counts binary"
# Rows of kind 3 have no block: they carry a shard's numbers of successors (``own``) of the words in ``words``.
_ANSWERS = "shard int, block long, kind int, words binary, own binary, successors binary, total long, different long"


def _streams(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Blocks of documents as numbers into the block's own list of word hashes."""
    def blocks(it):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        docs, sizes, parts = [], [], []
        number: defaultdict = defaultdict()
        number.default_factory = number.__len__

        def close():
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            held = [zlib.crc32(str(d).encode()) % 10 == 0 for d in docs]
            row = [[block], [docs], [sizes], [held], [pa.compress(np.concatenate(parts), "zstd", asbytes=True)], [hashes.tobytes()]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)],
                                              names=["block", "doc_ids", "sizes", "held_out", "ids", "words"])

        held = 0
        for batch in slices(it, 1):
            for doc, value in zip(*(c.to_pylist() for c in batch.columns)):
                words = (value or "").encode().lower().split()
                words.append(END)
                docs.append(doc)
                sizes.append(len(words))
                parts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield close()
                    docs, sizes, parts, held, block = [], [], [], 0, block + 1
                    number.clear()
        if docs:
            yield close()

    return df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(blocks, _STREAM)


def _pairs(ids: np.ndarray, sizes: np.ndarray, n_words: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (previous word, word) numbers of a block and which of them each word is."""
    previous = np.empty(len(ids), np.int64)
    previous[1:] = ids[:-1]
    previous[np.cumsum(sizes) - sizes] = end
    return np.unique(previous * n_words + ids, return_inverse=True)


def _open(row: dict, paired: bool = True) -> tuple:
    sizes, words = np.array(row["sizes"], np.int64), np.frombuffer(row["words"], np.uint64)
    ids = np.frombuffer(pa.decompress(row["ids"], int(sizes.sum()) * 4, "zstd"), np.uint32).astype(np.int64)
    end = int(ids[sizes[0] - 1])
    return ids, words, sizes, np.array(row["held_out"], bool), _pairs(ids, sizes, len(words), end) if paired else None


def _packed(array: np.ndarray) -> bytes:
    """An array compressed as a whole, which finds far more repeats than a shuffle's own small blocks; its size comes first."""
    return array.nbytes.to_bytes(8, "little") + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def _pair_shard(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    return _shard_of((first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F), shards)


def _by_shard(shard: np.ndarray, shards: int):
    """Each shard that has elements, with their places."""
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return [(s, order[cuts[s]:cuts[s + 1]]) for s in np.flatnonzero(np.diff(cuts)).tolist()]


def _requests(streams: DataFrame, shards: int, kind: int) -> DataFrame:
    """Distinct words (kind 1) or pairs (kind 2) of each block by shard, with their training counts."""
    def rows(it):
        for batch in slices(it, _STREAM_IDS, 1):  # a block at a time
            for row in batch.to_pylist():
                ids, words, sizes, held_out, paired = _open(row, kind == 2)
                learn = np.repeat(~held_out, sizes).astype(np.float64)
                if kind == 1:
                    home, context, word = _shard_of(words, shards), words[:0], words
                    count = np.bincount(ids, weights=learn, minlength=len(words))
                else:
                    pairs, which = paired
                    context, word = words[pairs // len(words)], words[pairs % len(words)]
                    home, count = _pair_shard(context, word, shards), np.bincount(which, weights=learn, minlength=len(pairs))
                for s, take in _by_shard(home, shards):
                    yield pa.RecordBatch.from_pylist([{
                        "shard": s, "block": row["block"], "kind": kind,
                        "contexts": _packed(context[take]) if kind == 2 else b"",
                        "words": _packed(word[take]), "counts": _packed(count[take].astype(np.uint32))}],
                        schema=_COUNTS_ARROW)

    return streams.mapInArrow(rows, _COUNTS)


_COUNTS_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("kind", pa.int32()),
                           ("contexts", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())])


def _merge_pairs(shards: int):
    def answer(found: pd.DataFrame) -> pd.DataFrame:
        """Merges the pair counts of one shard, answers every block in the order it asked, and counts successors."""
        contexts, words, counts = ([_unpacked(x, kind) for x in found[column]] for column, kind in (
            ("contexts", np.uint64), ("words", np.uint64), ("counts", np.uint32)))
        n = np.concatenate(counts)
        seen = n > 0
        with tempfile.TemporaryFile() as file:
            trie = Trie(np.concatenate(contexts)[seen], np.concatenate(words)[seen], n[seen], file)
            own = [_packed(trie.look_up(c, w)) for c, w in zip(contexts, words)]
        known, successors = trie.successors
        parts = [(s, None, 3, _packed(known[at]), _packed(successors[at].astype(np.uint32)))
                 for s, at in _by_shard(_shard_of(known, shards), shards)]
        rows = [(s, b, 2, b"", o) for s, b, o in zip(found["shard"], found["block"], own)] + parts
        out = pd.DataFrame(rows, columns=["shard", "block", "kind", "words", "own"]).astype({"block": "Int64"})
        return out.assign(successors=b"", total=0, different=0)

    return answer


def _merge_words(found: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """Merges the word counts of one shard and the numbers of successors, and answers every block."""
    if not len(found):
        return pd.DataFrame(columns=["shard", "block", "kind", "words", "own", "successors", "total", "different"])
    words = [_unpacked(x, np.uint64) for x in found["words"]]
    known, which = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(which, weights=np.concatenate([_unpacked(x, np.uint32) for x in found["counts"]]),
                        minlength=len(known)).astype(np.int64)
    successors = np.zeros(len(known), np.uint32)
    for context, n in zip(parts["words"], parts["own"]):
        successors[np.searchsorted(known, _unpacked(context, np.uint64))] += _unpacked(n, np.uint32)
    asked = np.split(which, np.cumsum([len(w) for w in words])[:-1])
    out = found[["shard", "block", "kind"]].assign(words=b"", total=0, different=0)
    out["own"], out["successors"] = [_packed(total[x]) for x in asked], [_packed(successors[x]) for x in asked]
    out.loc[out.index[0], ["total", "different"]] = int(total.sum()), int(np.count_nonzero(total))
    return out


def score(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every document, learned from nine tenths of them.

    Words are lower-cased (A-Z) and each document ends with an end mark that counts as a
    word.  Documents whose id's CRC-32 is divisible by ten are ``held_out``.  Besides
    ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``, a row has
    ``base_score``, from single words, and ``score``, from pairs.  Null and empty texts
    are only an end mark.  Repeated rows are scored, and learned from, once each; a null
    doc_id is treated as the text "None".
    """
    streams = stage(_streams(df, doc_id, text), "word-streams")
    size = streams.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).agg(F.sum("n")).first()[0]
    shards = (size or 0) // SHARD_WORDS + 1
    of_pairs = stage(_requests(streams, shards, 2).groupBy("shard").applyInPandas(_merge_pairs(shards), _ANSWERS), "pair-answers")
    of_words = stage(_requests(streams, shards, 1).groupBy("shard").cogroup(of_pairs.where("kind = 3").groupBy("shard"))
                     .applyInPandas(_merge_words, _ANSWERS), "word-answers")
    answers = of_words.union(of_pairs.where("kind = 2")).select("block", "shard", "kind", "own", "successors")
    totals = of_words.agg(F.sum("total").alias("n"), F.sum("different").alias("v")).first()
    n, v = totals["n"] or 0, totals["v"] or 0

    def add_up(stream: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(stream):
            return pd.DataFrame(columns=["doc_id"])
        row = stream.iloc[0]
        ids, words, sizes, held_out, (pairs, which) = _open(row)
        singles, successors, own = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint32), np.zeros(len(pairs), np.uint8)
        first, second = pairs // len(words), pairs % len(words)
        places = {1: dict(_by_shard(_shard_of(words, shards), shards)),
                  2: dict(_by_shard(_pair_shard(words[first], words[second], shards), shards))}
        for shard, kind, a, b in zip(answers["shard"], answers["kind"], answers["own"], answers["successors"]):
            at = places[kind][shard]
            if kind == 1:
                singles[at], successors[at] = _unpacked(a, np.int64), _unpacked(b, np.uint32)
            else:
                own[at] = _unpacked(a, np.uint8)
        base = (singles + ADDED) / (n + ADDED * (v + 1))
        # A word is followed by another, or by the end mark, as often as it occurs.
        total = np.maximum(singles, 1)[first]
        smooth = np.where(singles[first] > 0, (_COUNT[own] + DISCOUNT * successors[first] * base[second]) / total, base[second])
        starts = np.cumsum(sizes) - sizes
        sums = lambda per_word: np.add.reduceat(per_word, starts)
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "held_out": held_out, "n_tokens": sizes,
            "n_known": sums((singles > 0)[ids].astype(np.int64)), "train_tokens": n,
            "base_score": sums(np.log10(base)[ids]), "score": sums(np.log10(smooth)[which])})

    return streams.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
