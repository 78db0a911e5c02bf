"""Huffman-coded token-id files: a compact store of tokenised documents in id order.

``encode_words`` turns texts into packed token ids, ``write`` codes them and
``read`` gives them back.  The code is a canonical, length-limited Huffman code over
the id counts of the whole corpus, so the code lengths alone describe it.

A store is a folder of two Parquet tables.  ``lengths`` has the code length of each
id.  ``blocks`` has one row per coded block of consecutive documents:

* ``part``, ``block``: position of the block; documents ascend over (part, block)
* ``doc_ids``, ``n_ids``: the documents of the block and how many ids each has
* ``payload``: the codes, first bit highest, padded with zeros
* ``offsets``: the bit at which every ``STRIDE``-th id of the block begins, packed as
  little-endian unsigned 64-bit integers

Each block decodes on its own, and within a block every checkpoint does, so a reader
advances through all stretches of a block at once with one table look-up per id.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from heapq import merge

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm.common import slices

MAX_BITS = 16      # longest code; the decoding table has 2**MAX_BITS entries
STRIDE = 256       # ids between two checkpoints
BLOCK_IDS = 1 << 20  # a block is closed once it has this many ids
LINE_WORDS = 200   # words encoded in one call
RUN_BYTES = 1 << 24  # texts whose distinct words are looked up together
REMEMBERED_WORDS = 400_000  # encoded words a worker remembers; bounds memory only
ID_TYPES = {2: "<u2", 4: "<u4"}  # packed ids by their size in bytes


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer, _closing_marks(tokenizer)


def _closing_marks(tokenizer) -> re.Pattern | None:
    """Finds the marks that end a word, after a letter or digit from which the tokenizer always parts them."""
    parts = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
    marks = "".join(m for m in string.punctuation if len(parts(f"a{m}")) == len(parts(f"0{m}")) == 2)
    one = f"[{re.escape(marks)}]"
    return re.compile(rf"({one}(?<=[a-z0-9].){one}*)(?=\s|\Z)".encode()) if marks else None


def _encode(tokenizer, words: list[str], kind: str = "<u4") -> list[bytes]:
    """Packed ids of each word.  Words are encoded as lines of many, which is faster, and cut apart by their places."""
    groups = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
    out = []
    for group, line in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
        ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
        starts = np.fromiter((start for start, _ in line.offsets), np.int64, len(line))
        ids = np.array(line.ids, kind)
        cuts, packed = [0, *(np.searchsorted(starts, ends) * ids.itemsize).tolist()], ids.tobytes()
        out += [packed[a:b] for a, b in zip(cuts, cuts[1:])]
    return out


@lru_cache(maxsize=1)
def _remembered(path: str, id_bytes: int) -> tuple[dict[bytes, bytes], set[bytes]]:
    """Packed ids of the words that this worker has encoded, and those of the words that it has met again."""
    return {}, set()


def encode_words(df: DataFrame, tokenizer_path: str, end_id: int | None = None,
                 doc_id: str = "doc_id", text: str = "text", id_bytes: int = 4) -> DataFrame:
    """Token ids of each text as ``doc_id`` and ``ids`` (little-endian unsigned, ``id_bytes`` each: 2 or 4).

    For tokenizers that drop white space and never join words across it: each
    distinct word is encoded once, without the marks that close it.  ``end_id``, if
    given, closes every document; a null or empty text has no other id.  Repeated rows
    stay repeated.
    """
    end = b"" if end_id is None else int(end_id).to_bytes(id_bytes, "little")

    def batches(it):
        tokenizer, marks = _tokenizer(tokenizer_path)
        known, again = _remembered(tokenizer_path, id_bytes)
        for batch in slices(it, 1, RUN_BYTES):
            # Only the distinct words of a run of texts become Python objects.
            lines = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column(1), "")))
            words = lines.flatten().dictionary_encode()
            text = b"\n".join(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False))
            text = marks.sub(rb" \1", text) if marks else text
            if len(known) > REMEMBERED_WORDS:  # words met in one run of texts only are forgotten first
                kept = {w: known[w] for w in again} if len(again) < REMEMBERED_WORDS * 3 // 4 else {}
                known.clear()
                known.update(kept)
                again.clear()
            distinct = set(text.split())
            new = list(distinct.difference(known))
            again |= distinct.difference(new)
            for i in range(0, len(new), 10_000):
                block = new[i:i + 10_000]
                known.update(zip(block, _encode(tokenizer, [w.decode() for w in block], ID_TYPES[id_bytes])))
            # A word without closing marks is known as it is; others are put together.
            ids = [known.get(w) or b"".join(map(known.__getitem__, w.split())) for w in text.split(b"\n")]
            ends = lines.offsets.to_numpy() - lines.offsets[0].as_py()
            places = np.insert(words.indices.to_numpy(), ends[1:], len(ids))  # the end follows each text's last word
            texts = pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)),
                                             pa.array([*ids, end], pa.binary()).take(pa.array(places)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_join(texts, b"")], names=["doc_id", "ids"])

    return df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        batches, "doc_id long, ids binary")


def id_counts(tokens: DataFrame, id_bytes: int = 4) -> DataFrame:
    """How often each id occurs over all rows: ``id``, ``n``."""
    def batches(it):
        total = np.zeros(0, np.int64)
        for batch in it:
            ids = np.frombuffer(b"".join(x for x in batch.column(0).to_pylist() if x), ID_TYPES[id_bytes])
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Optimal code length of each id, none above ``max_bits`` (package-merge)."""
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids do not fit codes of {max_bits} bits")
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    leaves = sorted((n, (i,)) for i, n in counts.items())
    level: list[tuple[int, tuple]] = []
    for _ in range(max_bits):
        pairs = ((a[0] + b[0], (a, b)) for a, b in zip(level[::2], level[1::2]))
        level = list(merge(leaves, pairs, key=lambda x: x[0]))
    lengths = dict.fromkeys(counts, 0)
    open_packages = level[:2 * len(counts) - 2]
    while open_packages:
        content = open_packages.pop()[1]
        if len(content) == 1:
            lengths[content[0]] += 1
        else:
            open_packages += content
    return lengths


def canonical_codes(lengths: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Code and length by id: codes ascend by (length, id)."""
    size = max(lengths, default=0) + 1
    codes, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    code = last = 0
    for length, i in sorted((n, i) for i, n in lengths.items()):
        code <<= length - last
        codes[i], bits[i], last = code, length, length
        code += 1
    return codes, bits


def pack(ids: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[bytes, bytes]:
    """Coded bits of a block and the bit offsets of its checkpoints."""
    size = bits[ids]
    ends = np.cumsum(size)
    starts = ends - size
    # A code of up to 16 bits touches three bytes at most; no two codes share a bit, so adding sets them.
    window = codes[ids] << (24 - size - (starts & 7)).astype(np.uint64)
    first = starts >> 3
    length = (int(ends[-1]) + 7 >> 3) if len(ids) else 0
    out = np.zeros(length + 3)
    for k in range(3):
        part = (window >> np.uint64(16 - 8 * k)) & np.uint64(255)
        out += np.bincount(first + k, weights=part, minlength=length + 3)
    return out[:length].astype(np.uint8).tobytes(), starts[::STRIDE].astype("<u8").tobytes()


def unpack(payload: bytes, offsets: bytes, n: int, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ids of a block: all stretches between checkpoints advance together."""
    data = np.frombuffer(payload + b"\0\0\0", np.uint8).astype(np.uint32)
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    for step in range(STRIDE):
        if step == (n - 1) % STRIDE + 1:  # the last stretch has ended
            at = at[:-1]
        if not len(at):
            break
        byte = at >> 3
        window = (data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]) >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[step, :len(at)] = symbols[window]
        at = at + sizes[window]
    return out.T.reshape(-1)[:n]


def decoding_table(lengths: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next ``MAX_BITS`` bits."""
    symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    at = 0
    for length, i in sorted((n, i) for i, n in lengths.items()):
        span = 1 << MAX_BITS - length
        symbols[at:at + span], sizes[at:at + span] = i, length
        at += span
    return symbols, sizes


def write(tokens: DataFrame, path: str, id_bytes: int = 4) -> None:
    """Write ``doc_id`` and packed ``ids``, of ``id_bytes`` each, as a store in ascending ``doc_id`` order.

    ``tokens`` is read three times, so stage it first if it is costly to compute.
    Null ids count as none; a null doc_id comes first.  Other columns are left out.
    """
    spark = tokens.sparkSession
    # One row per id of the vocabulary, which 2**MAX_BITS bounds.
    lengths = code_lengths({r["id"]: r["n"] for r in id_counts(tokens, id_bytes).collect()})
    spark.createDataFrame(list(lengths.items()), "id long, bits int").coalesce(1).write.parquet(f"{path}/lengths")
    codes, bits = canonical_codes(lengths)

    def blocks(it):
        docs: list[int | None] = []
        ids: list[bytes] = []
        held = block = part = 0

        def close():
            payload, offsets = pack(np.frombuffer(b"".join(ids), ID_TYPES[id_bytes]), codes, bits)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "doc_ids": docs, "n_ids": [len(x) // id_bytes for x in ids],
                "payload": payload, "offsets": offsets}], schema=_BLOCK_ARROW)

        for batch in it:
            for part, doc, value in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append(doc)
                ids.append(value or b"")
                held += len(ids[-1]) // id_bytes
                if held >= BLOCK_IDS:
                    yield close()
                    docs, ids, held, block = [], [], 0, block + 1
        if docs:
            yield close()

    (tokens.select("doc_id", "ids").orderBy("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .mapInArrow(blocks, _BLOCK).write.parquet(f"{path}/blocks"))


_BLOCK = "part int, block int, doc_ids array<long>, n_ids array<int>, payload binary, offsets binary"
_BLOCK_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                          ("n_ids", pa.list_(pa.int32())), ("payload", pa.binary()), ("offsets", pa.binary())])


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and packed ``ids``."""
    lengths = {r["id"]: r["bits"] for r in spark.read.schema("id long, bits int").parquet(f"{path}/lengths").collect()}
    symbols, sizes = decoding_table(lengths)
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per block of a million ids.
    starts = (blocks.select("part", "block", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
              .select("part", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("start")))

    def documents(it):
        for batch in it:
            for row in batch.to_pylist():
                n = np.array(row["n_ids"], np.int64)
                ends = np.cumsum(n)
                ids = unpack(row["payload"], row["offsets"], int(ends[-1]), symbols, sizes).astype("<u4").tobytes()
                cuts = [0, *(ends * 4).tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - n),
                    pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(starts), ["part", "block"]).mapInArrow(documents, "doc_id long, start long, ids binary")
