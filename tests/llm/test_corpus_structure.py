"""The conversation trie, phrase collocations and language identification on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptide.llm import collocations, jobs, language, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node int"


def trie_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        found = members[node]
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(found) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        rows.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
                  leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Invented chats: few distinct turns, so that openings are shared; some are empty, repeated or very deep.
def invented_conversations():
    rng = np.random.default_rng(3)
    turns = [("user", "hi"), ("assistant", "hello ß漢"), ("", ""), ("user", ""), ("user", "hi there")]
    found = {int(i) * 7 - 50: tuple(turns[t] for t in rng.integers(0, 5, rng.integers(0, 7))) for i in range(150)}
    return found | {5000: tuple(turns[:1] * 60), 5001: tuple(turns[:1] * 59), 70_000: (), 70_001: ()}


@pytest.mark.parametrize("range_paths", [10_000, 4])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, range_paths):
    monkeypatch.setattr(prefix_trie, "RANGE_PATHS", range_paths)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", range_paths)
    try:
        chats = invented_conversations()
        rows = [(c, i or None, role or None, text or None, 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1)], TURNS)
        ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
        got = jobs.conversation_trie(turns, ids).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == trie_by_hand(chats)


def test_trie_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.nodes(prefix_trie.paths(none)).count() == 0


def phrases_by_hand(rows, longest, least, absorbed):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        gone = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * a >= absorbed * f[p[i:i + k]]}
        best = sorted((-s, -a, " ".join(p).encode(), left, right) for p, a in frequent.items() if p not in gone
                      for s, _, left, right in [min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                                    for k in range(1, len(p)))])
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("longest,span", [(3, 1 << 22), (4, 50), (2, 7)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, longest, span):
    monkeypatch.setattr(collocations, "SPAN_BYTES", span)
    rng = np.random.default_rng(5)
    vocabulary = ["New", "york", "city", "the", "of", "É", "漢字", "a,b", "end.", "\x1c", "x" * 80, "\n", "\t"]
    rows = [(["en", None, "de"][i % 3], " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for i in range(120)]
    rows += [("en", None), ("en", ""), ("fr", "once only"), *[("en", "new york city")] * 50, ("de", "the of " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    got = collocations.collocations(docs, longest=longest, least=4, absorbed=40)
    assert sorted(tuple(r) for r in got.collect()) == phrases_by_hand(rows, longest, 4, 40)


def test_collocations_of_nothing_are_empty(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# Invented languages: each draws its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["éa", "ou", "lo", "ñi"]}


def invented_texts(seed, n):
    rng = np.random.default_rng(seed)
    return [(lang, " ".join("".join(rng.choice(s, 3)) for _ in range(12))) for lang, s in SYLLABLES.items() for _ in range(n)]


def test_languages_are_told_apart_on_new_texts(spark):
    known = language.profiles(spark.createDataFrame([*invented_texts(1, 30), (None, "lo lo"), ("aa", None)], "lang string, text string"))
    odd = [(None, None), (None, ""), (None, "123 !?"), ("aa", "KALO " * 50_000)]
    rows = language.identify(spark.createDataFrame(invented_texts(2, 20) + odd, "lang string, text string"), known).collect()
    assert len(rows) == 64 and all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in rows)
    with pytest.raises(ValueError, match="score"):
        language.identify(spark.createDataFrame([("a", 1)], "text string, score int"), known)


def test_no_language_is_known_without_examples(spark):
    none = spark.createDataFrame([], "lang string, text string")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert [tuple(r) for r in language.identify(docs, language.profiles(none)).collect()] == [("some text", "und", 0.0)]


def test_sequences_stay_within_words_and_join_across_spans(monkeypatch):
    whole = [x.tolist() for x in language.sequences("Ab cd, abÉ")]
    monkeypatch.setattr(language, "SPAN", 3)
    assert [x.tolist() for x in language.sequences("Ab cd, abÉ")] == whole
    # Per word of n letters: n single ones, n + 1 pairs and n triples, start and end included.
    assert language.sequences("ab cd")[1].sum() == 2 * (2 + 3 + 2)
