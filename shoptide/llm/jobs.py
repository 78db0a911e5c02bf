"""The training-data jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import (byte_bpe, collocations, language, line_dedup, mixing, nearest, ngram_lm, pii, prefix_trie,
                          quality, sharding, simhash, token_files)
from shoptide.llm.common import stage, tokenizer_file, word_count, work_folder

SHARDS = 40
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents shuffled uniformly into 40 shards whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs, SHARDS, seed=20).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded with the byte-level vocabulary and decoded again: digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, ranks).select("doc_id", "ids")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Documents tokenised, written as Huffman-coded id files in doc_id order, and read back."""
    tokens = token_files.encode_words(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, id_bytes=2)
    path = work_folder(spark, "token-store")
    token_files.write(stage(tokens, "tokens"), path, id_bytes=2)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most 3 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the weighed rules keep it."""
    return quality.judge(_table(spark, folder, "documents"), carry=["doc_id"])


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms of the same format.

    The key comes from the session setting ``spark.shoptide.pseudonymKey``; keep it
    secret, and the same for all tables whose values are to stay linked.  Where it is
    unset, each run draws a key of its own and forgets it.
    """
    key = spark.conf.get("spark.shoptide.pseudonymKey", None) or secrets.token_hex(16)
    return pii.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


# The web crawl is one source; all others are curated collections.
CRAWL = "src0"
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"crawl": 0.4, "collections": 0.6}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}}


def with_domain(docs: DataFrame) -> DataFrame:
    return docs.withColumn("domain", F.when(F.col("source") == CRAWL, "crawl").otherwise("collections"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix as large as the corpus, by domain, language and source, with at most four epochs of any."""
    docs = with_domain(_table(spark, folder, "documents")).select(
        "doc_id", *MIX_LEVELS, word_count(F.col("text")).alias("n_words"))
    return mixing.mix(docs, MIX_LEVELS, "n_words", MIX_WEIGHTS, total=F.col("tokens"), max_epochs=4, seed=7)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word-pair model learned from nine tenths of them."""
    return ngram_lm.score(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with the first of its near copies; only that one is kept."""
    return line_dedup.line_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def _digests(batches):
    """One SHA-256 per node over its pieces of text, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        for key, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if digest:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations, each with a digest of those that end at it.

    ``conversations`` names all conversations, as some may have no turn.
    """
    paths = stage(prefix_trie.paths(turns, conversations), "conversation-paths")
    # Ids are joined in blocks first, so that a node where very many end is quick to digest.
    ids = paths.groupBy(prefix_trie.last_node().alias("node"), F.floor(F.col("conv_id") / 65536).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ids.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        _digests, "node binary, ends_sha256 string")
    return prefix_trie.nodes(paths).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"), longest=3, least=10, absorbed=50, top=2000)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    known = language.profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), known).drop("text")
