"""The training-data operators against brute force, exact round trips and laws, on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.llm import (byte_bpe, components, line_dedup, mixing, nearest, ngram_lm, pii, quality, sharding, simhash,
                          token_files)

# Invented sentences; odd rows cover nulls, blanks, repeats, long texts and other scripts.
WORDS = "the river of glass and a small boat drift to old harbour lights in slow winter rain while gulls call".split()
DOCS = "doc_id long, text string, lang string, id long"


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.integers(100)) if rng.random() < 0.3 else "") for _ in range(n))


def texts():
    base = [sentence(i, 60) for i in range(25)]
    near = [t.replace("river", "stream", 1) for t in base[:5]]
    odd = [None, "", " \t\n", "word", "a b", "Über 漢字かな 漢字", base[0], base[0], "x" * 5000, sentence(99, 5000),
           "same line\nsame line\n\nother", "<|endoftext|> isn't 12 \x1c"]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, 7) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, empty):
    import tiktoken

    ranks = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
                                mergeable_ranks=byte_bpe.MergeReplay(ranks).ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts())
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_token_files_give_back_every_id(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.encode_special_tokens = True
    tokens = token_files.encode_words(docs, tokenizer("word_bpe_49k.json"), end_id=1)
    token_files.write(tokens, f"{scratch}/store")
    rows = sorted(token_files.read(spark, f"{scratch}/store").collect())
    start = 0
    for r, text in zip(rows, texts(), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1] and r.start == start
        start += len(ids)
    token_files.write(token_files.encode_words(empty, tokenizer("word_bpe_49k.json")), f"{scratch}/none")
    assert token_files.read(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("kinds,n", [(1, 300), (2, 1), (40, 5000), (3000, 20000)])
def test_huffman_codes_round_trip_within_the_length_limit(kinds, n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.4, n) ** 3, kinds).astype("<u4")
    lengths = token_files.code_lengths(dict(Counter(ids.tolist())))
    assert max(lengths.values()) <= token_files.MAX_BITS and sum(2.0 ** -x for x in lengths.values()) <= 1
    coded = token_files.pack(ids, *token_files.canonical_codes(lengths))
    assert (token_files.unpack(*coded, n, *token_files.decoding_table(lengths)) == ids).all()


def test_shards_are_exact_gapless_and_keep_every_row(docs, empty):
    rows = sharding.shuffle_into_shards(docs, 5, seed=3).collect()
    assert Counter(r.text for r in rows) == Counter(texts())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(5) for i in range(sizes[s])]
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_communication_matrix_has_hypergeometric_means_and_exact_sums():
    draws = np.array([sharding.communication_matrix([30, 50, 20], 4, seed) for seed in range(400)])
    assert (draws.sum(axis=2) == [30, 50, 20]).all() and (draws.sum(axis=1) == 25).all()
    assert np.allclose(draws.mean(axis=0), np.outer([30, 50, 20], [0.25] * 4), atol=0.5)
    assert abs(draws[:, 1, 0].var() - 50 * 0.25 * 0.75 * 50 / 99) < 1


def test_simhash_groups_equal_brute_force(docs, empty):
    import xxhash

    def bits(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for t in texts()]
    root = list(range(len(prints)))
    for _ in root:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [(r.fingerprint, r.component_id) for r in rows] == [(f"{p:016x}", c) for p, c in zip(prints, root)]
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_near_pairs_misses_none(spark, distance):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 60)
    prints = {int(b) for b in base}
    for b in base:
        for flips in (1, 3, 4):
            value = int(b) % 2**64
            for at in rng.choice(64, flips, replace=False):
                value ^= 1 << int(at)
            prints.add(value - (value >> 63 << 64))
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "bits long"), distance).collect()
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {frozenset(r) for r in found} == expected


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_quality_counts_and_junk(spark, empty):
    junk = " ".join(f"{w}%%% |" for w in sentence(3, 80).split())
    rows = [(i, t, "en", 1) for i, t in enumerate([*texts(), junk, "no no no " * 40])]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert found[0].kept and not found[len(rows) - 2].kept and not found[len(rows) - 1].kept
    assert quality.judge(empty).count() == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark, empty):
    # Invented values: a card number with a valid check digit and one without, and so on.
    text = ("card 4539578763621486 or 4539578763621487, +1 (706) 555-3138, 10.20.30.40, 999.1.1.1, on 2024-02-29 and "
            "2024-02-31; Ann.Lee7@mail.example.com")
    rows = [(1, text, None, 1), (2, "again 4539578763621486", None, 1), (3, None, None, 1), (4, "", None, 1), (5, "plain 7", None, 1)]
    found = {r.doc_id: r for r in pii.pseudonymise(spark.createDataFrame(rows, DOCS), "k").collect()}
    new = found[1].text
    assert re.sub("[0-9]", "9", new.split(";")[0]).replace("99.", "9.").count("9") > 20 and found[1].n_pseudonyms == 5
    for gone in ("4539578763621486", "555-3138", "10.20.30.40", "2024-02-29", "Ann.Lee7@"):
        assert gone not in new
    for stays in ("4539578763621487", "999.1.1.1", "2024-02-31", "+1 ("):
        assert stays in new
    card = re.search(r"card (\d{16})", new)[1]
    digits = [int(c) for c in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert found[2].text == f"again {card}"
    assert (found[3].text, found[4].text, found[5].text) == (None, "", "plain 7")
    assert pii.pseudonymise(empty, "k").count() == 0


def test_numbers_beside_cards_and_phones_stay_outside(spark):
    # Invented card and phone numbers.
    card, phone = "4539578763621486", "+1 706 555 3138"
    texts = [f"card {card} 12/27", f"no 12 {card}", "4539 5787 6362 1486 123", f"call {phone} 2024", f"call {phone}", "call (706) 555-3138 now",
             "706-555-3138", "01 23 45 67 89", "020 7946 0958"]
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
    new = [r.text for r in sorted(pii.pseudonymise(df, "k").collect())]
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(new, texts))
    assert new[0].endswith(" 12/27") and new[1].startswith("no 12 ") and new[2].endswith(" 123")
    assert new[0][5:21] == new[1][6:] and new[3] == f"{new[4]} 2024"


def test_a_number_stays_linked_however_it_is_written(spark):
    # Invented card and phone numbers.
    same = [["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486"],
            ["+1 (706) 555-3138", "+17065553138", "+1 706 555 3138", "(706) 555-3138", "706-555-3138"],
            ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958"]]
    for texts in same:
        df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
        new = [r.text for r in sorted(pii.pseudonymise(df, "k").collect())]
        assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(new, texts))
        assert len({re.sub(r"\D", "", t)[-10:] for t in new}) == 1


def test_pseudonyms_are_a_permutation(spark):
    values = spark.range(1000).select(F.format_string("10.0.%d.%d", (F.col("id") / 256).cast("int"), F.col("id") % 256).alias("v"))
    assert values.select(pii.pseudonym(F.col("v"), F.lit("k")).alias("p")).distinct().count() == 1000


def test_line_groups_find_near_copies_and_keep_the_first(spark, empty):
    long = sentence(1, 40)
    rows = [(1, f"{long}\n\nshort", None, 1), (2, f"{sentence(2, 40)}\n{long}", None, 1),
            (3, long.replace("boat", "ship", 1) + "\nshort", None, 1), (4, None, None, 1), (5, " ", None, 1)]
    df = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.kept) for r in line_dedup.line_groups(df).collect()}
    assert found == {(1, 0): (1, 0, True), (1, 2): (1, 2, True), (2, 0): (2, 0, True), (2, 1): (1, 0, False),
                     (3, 0): (1, 0, False), (3, 1): (1, 2, False)}
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).collect()}
    assert left == {1: rows[0][1], 2: sentence(2, 40), 3: "", 4: None, 5: " "}
    assert line_dedup.line_groups(empty).count() == 0


def test_lines_that_differ_only_within_a_long_word_are_kept(spark):
    # Invented addresses, code and Lao text: each pair has the same first 12 characters.
    lines = ["https://www.alpha.org/news/1", "https://www.beta-shop.com/cart", "self.assertEqual(1,a)", "self.assertEqual(99,zz)",
             "ສະບາຍດີຕອນເຊົ້າທຸກຄົນ", "ສະບາຍດີຕອນເຊິ່ງບໍ່ມີໃຜຮູ້ຈັກ"]
    df = spark.createDataFrame([(i, x, None, 1) for i, x in enumerate(lines)], DOCS)
    assert all(r.kept for r in line_dedup.line_groups(df).collect())


def test_lines_are_removed_only_from_the_row_that_repeats_them(spark):
    a, b, c, d = (sentence(i, 30) for i in range(50, 54))
    texts = [f"{a}\n{b}", f"{c}\n{b}", f"{d}\n{sentence(54, 30)}", f"{a}\n{b}"]
    for doc_id in (None, 7):
        df = spark.createDataFrame([(doc_id, t, None, 1) for t in texts], DOCS)
        left = [r.text for r in line_dedup.drop_repeated_lines(df).collect()]
        assert sorted(x for t in left for x in t.split("\n") if x) == sorted({x for t in texts for x in t.split("\n")})
        assert len(left) == 4


def test_one_row_of_each_group_of_near_duplicates_stays(spark, empty):
    a, b, c = (sentence(i, 60) for i in range(60, 63))
    rows = [(None, a, None, 1), (None, b, None, 1), (None, b, None, 2), (3, c, None, 1), (3, c, None, 2), (2, c, None, 3), (None, c, None, 4)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(None, a), (None, b), (2, c)])
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_near_copies_among_many_lines_with_one_opening_are_all_found(spark):
    # Made-up letters: all lines begin alike, and each two of them have half of the rest in common.
    rng = np.random.default_rng(8)
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    opening = letters(200)
    lines = [opening + middle + letters(16) for middle in [letters(20) for _ in range(150)] for _ in range(2)]
    found = {r.doc_id: r.first_doc_id for r in line_dedup.line_groups(
        spark.createDataFrame([(i, x, None, 1) for i, x in enumerate(lines)], DOCS)).collect()}
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if len(x & sets[j]) >= 0.8 * len(x | sets[j]):
                root = [root[j] if k == root[i] else k for k in root]
    assert len(set(root)) == 150 and len(set(found.values())) == 150
    assert all(found[i] == found[i + 1] == i for i in range(0, 300, 2))


def test_lines_are_compared_only_if_their_rare_shingles_leave_it_open(spark, monkeypatch):
    # Made-up letters: one opening, then ten of forty signs; most pairs share a few rare shingles, but none is similar.
    rng = np.random.default_rng(3)
    opening = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 120))
    lines = [opening + "".join(f"....{chr(0x4e00 + c)}" for c in rng.choice(40, 10, replace=False)) + "...." for _ in range(150)]
    compared, verified = [], line_dedup._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    found = line_dedup.line_groups(spark.createDataFrame([(i, x, None, 1) for i, x in enumerate([*lines, lines[0] + "."])], DOCS)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found if not r.kept} >= {(150, 0)}
    assert len(compared) == 2 and compared[1] < 1000, compared


def test_texts_are_compared_only_if_their_sketches_leave_it_open(spark, monkeypatch):
    # Made-up letters: one opening for all lines, and 60 pairs of near copies.
    rng = np.random.default_rng(9)
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    opening = letters(200)
    lines = [opening + middle + letters(12) for middle in [letters(40) for _ in range(60)] for _ in range(2)]
    compared, verified = [], line_dedup._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    found = line_dedup.line_groups(spark.createDataFrame([(i, x, None, 1) for i, x in enumerate(lines)], DOCS)).collect()
    assert {r.doc_id: r.first_doc_id for r in found} == {i: i - i % 2 for i in range(120)}
    assert sum(compared) < 120, compared


def test_mix_redistributes_among_siblings_first(spark):
    leaves = [("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000), ("b", None, 1000)]
    found = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(
        spark.createDataFrame(leaves, "d string, s string, tokens long"), ["d", "s"], {"d": {"a": 1, "b": 1}},
        F.lit(1200), max_epochs=1).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 500, ("b", "z"): 300, ("b", None): 300})


def test_mix_counts_what_every_leaf_has_already(spark):
    leaves = spark.createDataFrame([("crawl", 700), ("books", 200), ("news", 100)], "d string, tokens long")
    weights = {"d": {"crawl": 0.4, "books": 0.3, "news": 0.3}}
    budgets = lambda total: {r.d: r.budget for r in mixing.leaf_budgets(leaves, ["d"], weights, F.lit(total), max_epochs=4, min_epochs=1).collect()}
    assert budgets(1250) == pytest.approx({"crawl": 700, "books": 275, "news": 275})
    assert budgets(500) == pytest.approx({"crawl": 700, "books": 200, "news": 100})
    assert budgets(9000) == pytest.approx({"crawl": 2800, "books": 800, "news": 400})


def test_mix_repeats_small_leaves_and_takes_a_prefix_of_large_ones(spark, empty):
    rows = [(i, "t", "en" if i < 900 else None, 10) for i in range(1000)]
    df = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(df, ["lang"], "id", {"lang": {"en": 1}}, F.lit(6000), max_epochs=3).collect()
    by = Counter(r.lang for r in found)
    assert by == {"en": 300, None: 300} and {r.epoch for r in found if r.lang is None} == {0, 1, 2}
    assert len({(r.doc_id, r.epoch) for r in found}) == 600
    every = mixing.mix(df, ["lang"], "id", {}, F.col("tokens") * 1.25, max_epochs=4, min_epochs=1).collect()
    assert {r.doc_id for r in every} == set(range(1000)) and len(every) == 1250
    assert mixing.mix(empty, ["lang"], "id", {}, F.lit(10)).count() == 0


def test_nearest_vectors_reach_high_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24))
    vectors[5] = vectors[6] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(df, df.where("vec_id % 100 = 0 or vec_id > 9000"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 100):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = set(np.lexsort((np.arange(3000), -cosine))[:5].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r.vec_id for r in sorted(found) if r.query_id == 0][:2] == [5, 6]


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (500, 600), (5000, 2**64 - 1)])
def test_elias_fano_finds_exactly_its_values(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
    asked = np.concatenate([values, rng.integers(0, top, 1000, dtype=np.uint64, endpoint=True)])
    places = {int(v): i for i, v in enumerate(values)}
    assert ngram_lm.EliasFano(values, lambda a: a).find(asked).tolist() == [places.get(int(x), -1) for x in asked]


def test_language_model_equals_its_formula_and_beats_single_words(docs, empty):
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts())}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in words}
    single = Counter(w for i in words if not held[i] for w in words[i])
    pairs = Counter(p for i in words if not held[i] for p in zip([b"\n"] + words[i], words[i]))
    after, total = Counter(a for a, _ in pairs), Counter()
    for (a, _), k in pairs.items():
        total[a] += k
    n, v = single.total(), len(single)
    base = lambda w: (single[w] + 0.1) / (n + 0.1 * (v + 1))
    share = lambda a, w: ((max(pairs[a, w] - 0.75, 0) + 0.75 * after[a] * base(w)) / total[a]) if total[a] else base(w)
    gain = 0
    for r in ngram_lm.score(docs).collect():
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in single for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10(base(w)) for w in own))
        exact = sum(math.log10(share(a, w)) for a, w in zip([b"\n"] + own, own))
        assert exact - len(own) * ngram_lm.STEP - 1e-6 <= r.score <= exact + 1e-6
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 0 and ngram_lm.score(empty).count() == 0


def test_pairs_of_a_common_word_are_spread_over_the_shards(spark):
    # A made-up text in which one word comes before every other.
    text = " ".join(f"the w{i}" for i in range(4000))
    streams = ngram_lm._streams(spark.createDataFrame([(1, text, None, 1)], DOCS), "doc_id", "text")
    sizes = [len(r.words) // 8 for r in ngram_lm._requests(streams, 8, 2).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * sum(sizes) / 8


def test_language_model_is_the_same_in_many_shards(docs, monkeypatch):
    one = {r.doc_id: r for r in ngram_lm.score(docs).collect()}
    monkeypatch.setattr(ngram_lm, "SHARD_WORDS", 1000)
    for r in ngram_lm.score(docs).collect():
        assert r.score == pytest.approx(one[r.doc_id].score) and r.base_score == pytest.approx(one[r.doc_id].base_score)


def test_words_encoded_in_lines_equal_single_words():
    tokenizer, _ = token_files._tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words: combining marks at either end, characters that grow or shrink in normal form, lone controls.
    words = ["a", "́e", "é", "Å", "ẛ̣", "ﬁn", "İ", "don't", "'s", "x1.5", "\x00", "​", "\U0001f600", "กำ",
             "<|endoftext|>", "</w>", "각", "z" * 3000] * 30
    assert token_files._encode(tokenizer, words) == [
        np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]


def test_two_byte_ids_equal_whole_texts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up text: marks after letters, digits, accents and other marks.
    text = "It's a (test). End!! x' café. é! don't... 5, a.b! ,, 7% <|endoftext|> z'."
    docs = spark.createDataFrame([(1, text, None, 1), (2, None, None, 0)], DOCS)
    tokens = token_files.encode_words(docs, path, 1, id_bytes=2)
    ids = [*token_files._tokenizer(path)[0].encode(text, add_special_tokens=False).ids, 1]
    assert {r.doc_id: bytes(r.ids) for r in tokens.collect()} == {1: np.array(ids, "<u2").tobytes(), 2: b"\1\0"}
    token_files.write(tokens, str(tmp_path / "store"), id_bytes=2)
    assert {r.doc_id: bytes(r.ids) for r in token_files.read(spark, str(tmp_path / "store")).collect()} == {
        1: np.array(ids, "<u4").tobytes(), 2: b"\1\0\0\0"}


def test_blocks_of_words_are_kept_small(spark):
    # A made-up text of few different words.
    docs = spark.createDataFrame([(1, "one two three " * 5000, None, 1)], DOCS)
    assert sum(len(r.ids) for r in ngram_lm._streams(docs, "doc_id", "text").collect()) < 15_000


def test_line_groups_are_the_same_in_small_tasks(docs, monkeypatch):
    rows = lambda: sorted(map(tuple, line_dedup.line_groups(docs).collect()))
    expected = rows()
    monkeypatch.setattr(line_dedup, "TASK_LINES", 3)
    assert rows() == expected


def test_shingles_are_all_windows_and_found_without_a_search(spark):
    # Made-up lines: short ones, repeats, other scripts, characters of one to four bytes and some that grow in lower case.
    lines = ["a", "Abcd", "abcde", "aaaaaaaaaa", "Über 漢字かな 漢字", "x\U0001f600y\U0001f600zz\r", "İstanbul İ", sentence(3, 40)]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", F.lower("line").alias("low"), F.size(line_dedup.shingles(F.col("line"))).alias("n"))
    for r in found.collect():
        assert r.n == len({r.low[i:i + 5] for i in range(max(1, len(r.low) - 4))})
    assert "regexp" not in found._jdf.queryExecution().toString()


def test_repeated_words_are_not_held_one_by_one(spark):
    import tracemalloc
    from types import SimpleNamespace

    import pyarrow as pa

    rows = SimpleNamespace(select=lambda *columns: SimpleNamespace(mapInArrow=lambda batches, schema: batches))
    batches = token_files.encode_words(rows, tokenizer("word_bpe_49k.json"), 1, id_bytes=2)
    batch = lambda text: pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    list(batches(iter([batch("one two")])))  # loads the vocabulary
    many = batch("one two " * 500_000)
    tracemalloc.start()
    ids = next(batches(iter([many]))).column(1)[0].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == 2 * 1_000_001 and peak < 20_000_000  # a million words as objects take over 40 MB
