"""Byte-level BPE encoding and decoding by replaying the merges over a whole block of text.

Instead of encoding word by word, each task gathers the distinct words of the
documents it holds, indexes every adjacent token pair by the rank of the token it
would form, and applies the merges in rank order wherever they occur.  A merge
changes only its two neighbouring pairs, which are the only index entries updated.

Ids are packed as little-endian unsigned 32-bit integers in a binary column, the
layout that training loaders read.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoptide.llm.common import slices

# The vocabulary's split pattern.  White space is spelled out because libraries differ on \x1c-\x1f.
_S = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"

# Distinct words merged at once, and encoded words a worker remembers between batches.
# Both bound memory only: the ids do not depend on them.
BLOCK_WORDS = 100_000
REMEMBERED_WORDS = 600_000


class MergeReplay:
    """Encodes words with a rank file (one base64 token and its rank per line)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Every pair of tokens that forms a token, as one sorted number, with the rank it forms.
        pairs = sorted((self._pair(self.ranks[t[:i]], self.ranks[t[i:]]), r) for t, r in self.ranks.items()
                       for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pairs, self.forms = np.array(pairs, dtype=np.int64).T.copy()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _pair(left, right):
        return left * (1 << 31) + right

    def _formed(self, left, right) -> np.ndarray:
        """Ranks of the tokens that adjacent tokens form, -1 where they form none."""
        pair = np.where((left < 0) | (right < 0), -1, self._pair(left, right))
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.forms[at], -1)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a null text has none."""
        pieces = [self.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        for i in range(0, len(new), BLOCK_WORDS):
            block = new[i:i + BLOCK_WORDS]
            self.known.update(zip(block, self._merge([w.encode() for w in block])))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Replay the merges over all words at once.

        Tokens are linked positions; the last position is a stand-in for "none".
        In one pass a word merges only its first place of the lowest rank, so that a
        merge which this makes possible at a still lower rank goes before the rest.
        """
        whole = [self.ranks.get(w, -1) for w in words]
        sizes = np.fromiter((len(w) if r < 0 else 1 for w, r in zip(words, whole)), np.int64, len(words))
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        word = np.repeat(np.arange(len(words)), sizes)
        flat = np.frombuffer(b"".join(w if r < 0 else b"\0" for w, r in zip(words, whole)), np.uint8)
        token = np.append(self.bytes[flat], -1)
        whole = np.array(whole)
        token[(ends - 1)[whole >= 0]] = whole[whole >= 0]
        after = np.arange(1, n + 2)
        after[ends - 1] = after[n] = n
        before = np.arange(-1, n)
        before[ends - sizes] = before[n] = n
        forms = self._formed(token, token[after])

        index: dict[int, list[np.ndarray]] = {}  # rank -> positions whose pair forms that token
        queue: list[int] = []

        def enter(positions):
            ranks = forms[positions]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, i, j in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heappush(queue, rank)
                index[rank].append(positions[i:j])

        enter(np.arange(n))
        while queue:
            rank = heappop(queue)
            places = np.concatenate(index.pop(rank))
            places = np.sort(places[forms[places] == rank])  # others were changed by a neighbouring merge
            first = np.diff(word[places], prepend=-1) != 0
            if not first.all():
                index[rank] = [places[~first]]
                heappush(queue, rank)
                places = places[first]
            absorbed = after[places]
            following, preceding = after[absorbed], before[places]
            token[places], token[absorbed], forms[absorbed] = rank, -1, -1
            after[places], before[following] = following, places
            forms[places] = self._formed(token[places], token[following])
            forms[preceding] = self._formed(token[preceding], token[places])
            before[n], forms[n] = n, -1
            enter(np.concatenate([places, preceding]))
        alive = token[:n] >= 0
        packed = token[:n][alive].astype("<u4").tobytes()
        cuts = (np.concatenate([[0], np.cumsum(alive)[ends - 1]]) * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _replay(rank_file: str) -> MergeReplay:
    return MergeReplay(rank_file)


def _with_column(df: DataFrame, name: str, source: str, convert) -> DataFrame:
    """Append a binary column made from another one, batch by batch."""
    if name in df.columns:
        raise ValueError(f"column {name} exists already; name another one")
    at = df.columns.index(source)

    def batches(it):
        for batch in slices(it, at):
            made = pa.array(convert(batch.column(at).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])

    return df.mapInArrow(batches, T.StructType([*df.schema.fields, T.StructField(name, T.BinaryType())]))


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the packed token ids of ``text``.

    A null or empty text gets an empty value.  Rows, repeated ones included, keep
    all their columns; ``ids`` must be a new name.  ``rank_file`` must be readable
    on every executor.
    """
    return _with_column(df, ids, text, lambda texts: _replay(rank_file).encode(texts))


def decode(df: DataFrame, rank_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null."""
    def convert(values):
        replay = _replay(rank_file)
        return [None if v is None else replay.decode(v) for v in values]

    return _with_column(df, into, ids, convert)
