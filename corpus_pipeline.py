"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it leaves for the
next one, with the columns of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import byte_bpe, line_dedup, mixing, quality, simhash
from shoptide.llm.common import set_apart, stage, tokenizer_file, word_count
from shoptide.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, with_domain


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    named, text = set_apart(docs, "text")
    return quality.judge(named, text).where("kept").select(*named.columns).toDF(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed towards the target weights: each at least once, some more often."""
    named, doc_id, text, lang, source = set_apart(docs, "doc_id", "text", "lang", "source")
    counted = with_domain(named.select("*", F.col(lang).alias("lang"), F.col(source).alias("source"),
                                       word_count(F.col(text)).alias("n_words")))
    return mixing.mix(counted, MIX_LEVELS, "n_words", MIX_WEIGHTS, total=F.col("tokens") * 1.25, min_epochs=1,
                      max_epochs=4, seed=7, key=doc_id).select(*named.columns).toDF(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, packed as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("mixing", weighted_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
