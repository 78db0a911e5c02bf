"""Each stage of the corpus pipeline on small made-up documents that carry columns of confusing names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptide.llm import pii
from tests.llm.test_training_data import WORDS, sentence, tokenizer

EXTRA = ["_row", "row", "_gone", "_place", "_last", "_done", "done", "n_words", "kept", "quality", "domain", "epoch", "bits", "c0"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark):
    def make(texts, source="books"):
        rows = [(i, t, "en", source, len(t or ""), *[f"{c} {i}" for c in EXTRA]) for i, t in enumerate(texts)]
        columns = ", ".join(f"{c} string" for c in EXTRA)
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {columns}")

    return make


def apply(spark, stage, docs):
    """The stage's documents by id, after a check that the extra columns are those of the document."""
    result = STAGES[stage](spark, docs, "")
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in EXTRA)
    return rows


def test_rejected_documents_go(spark, documents):
    rng = np.random.default_rng(1)
    good = [". ".join(" ".join(rng.permutation(WORDS)) for _ in range(5)) + "." for _ in range(6)]
    kept = {r.doc_id for r in apply(spark, "quality rules", documents([*good, None, "", "too short", "again and again " * 60]))}
    assert kept == set(range(6))


def test_repeated_lines_go(spark, documents):
    a, b, c = (sentence(i, 30) for i in range(3))
    left = {r.doc_id: (r.text, r.n_chars) for r in apply(spark, "line dedup", documents([f"{a}\n{b}", f"{c}\n{a}", None, ""]))}
    assert left == {0: (f"{a}\n{b}", len(a) + len(b) + 1), 1: (c, len(c)), 2: (None, None), 3: ("", 0)}


def test_one_document_of_a_group_stays(spark, documents):
    a, b = sentence(1, 80), sentence(2, 80)
    assert {r.doc_id for r in apply(spark, "near-duplicate documents", documents([a, b, a, a]))} == {0, 1}


def test_every_document_enters_the_mix(spark, documents):
    docs = documents([sentence(i, 40) for i in range(12)]).withColumn("source", F.when(F.col("doc_id") < 9, "crawl").otherwise("books"))
    mixed = [r.doc_id for r in apply(spark, "mixing", docs)]
    assert set(mixed) == set(range(12)) and 12 <= len(mixed) <= 15


def test_ids_decode_to_the_text(spark, documents):
    import tiktoken.load

    texts = [sentence(1, 40), "Über 漢字", None, ""]
    by_id = {i: b for b, i in tiktoken.load.load_tiktoken_bpe(tokenizer("byte_bpe_50k.tiktoken")).items()}
    for r in STAGES["token ids"](spark, documents(texts), "").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.n_tokens and b"".join(by_id[i] for i in ids).decode() == (texts[r.doc_id] or "")


def test_pseudonyms_leave_other_columns_alone(documents):
    rows = pii.pseudonymise(documents(["write to ann@example.com", "nothing"]), "key", count="replaced").collect()
    assert [(r.replaced, r.text == "nothing") for r in rows] == [(1, False), (0, True)]
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in EXTRA)
