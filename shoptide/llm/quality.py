"""Document quality from weak rules: each votes good or bad or abstains, and a model weighs them.

The votes are treated as noisy reports of a hidden good/bad label.  Expectation-
maximisation over the counts of vote patterns estimates how each rule votes on good and
on bad documents; a document is kept if its posterior probability of being good is high
enough.  No labels are needed.  Only column expressions run on the documents.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.common import WORD, stage, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "der", "die", "und", "das", "zu", "den",
                  "ist", "von", "mit", "de", "la", "le", "et", "les", "des", "un", "une", "que", "el", "en", "los", "y",
                  "del", "se", "las", "por"]

# What a rule measures, when it votes good and when bad; in between it abstains.
RULES = {
    "few symbols": ("n_symbols / n_words", "< 0.02", "> 0.15"),
    "little repetition": ("n_repeat_words / n_words", "< 0.25", "> 0.35"),
    "distinct lines": ("n_dup_lines / n_lines", "< 0.1", "> 0.5"),
    "mostly lower case": ("n_upper / word_chars", "< 0.12", "> 0.3"),
    "function words": ("n_function_words / n_words", "> 0.15", "< 0.06"),
    "sentence marks": ("n_marks / n_words", "between 0.01 and 0.3", "> 0.5"),
}
# Starting points: share of good documents, and how rules vote (good, abstain, bad) on good and on bad ones.
PRIOR_GOOD = 0.85
VOTES_ON_GOOD, VOTES_ON_BAD = (0.85, 0.13, 0.02), (0.45, 0.2, 0.35)
PRIOR_WEIGHT = 0.02  # of all documents; keeps the labels from swapping and rare votes from certainty
ROUNDS = 25


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(windows):
        # Equal windows are neighbours once sorted by hash.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.when(
                (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull()),
            lambda i: i)))
        return _let(places, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))),
                       lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0), lambda s, n: s + n))

    windows = F.slice(F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2))),
                      1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; all zero for a null text."""
    body = F.coalesce(text, F.lit(""))
    count = lambda chars: F.regexp_count(body, F.lit(f"[{chars}]"))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))

    def counts(tokens):
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d"))
                 ).alias("lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            count("A-Z").alias("n_upper"),
            count(".!?").alias("n_marks"),
            F.size(F.filter(tokens, lambda w: w.isin(FUNCTION_WORDS))).alias("n_function_words"))

    return _let(words(text), counts)


def judge(df: DataFrame, text: str = "text", threshold: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """Adds the counts, ``base_failed``, the ``quality`` probability and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half of their words in
    repeated three-word windows; these are never kept.  Null and empty texts fail so.
    ``carry`` names the columns to return (default: all); added columns take the place of those of the same name.  Every row is judged on its
    own text, repeated rows alike; an empty table gives an empty result.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept"]
    names = [n for n in (df.columns if carry is None else carry) if n not in added]
    inner = [f"c{i}" for i in range(len(names))]  # clear of the names used here
    votes = [F.expr(f"case when n_words = 0 then 0 when {what} {good} then 1 when {what} {bad} then -1 else 0 end")
             .cast("int").alias(f"v{i}") for i, (what, good, bad) in enumerate(RULES.values())]
    counted = (df.select(*[F.col(f"`{n}`").alias(i) for n, i in zip(names, inner)], measures(F.col(f"`{text}`")).alias("m"))
               .select(*inner, "m.*").withColumns({"n_lines": F.greatest(F.col("lines.n"), F.lit(1)),
                                                   "n_dup_lines": F.col("lines.d").cast("long")}).drop("lines"))
    kept = added[:5]
    voted = stage(counted.select(*inner, *kept, *votes), "votes")
    log_odds = fit(voted)
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    quality = 1 / (1 + F.exp(-log_odds))
    return voted.select(*[F.col(i).alias(n) for i, n in zip(inner, names)], *kept, failed.alias("base_failed"),
                        quality.alias("quality"), (~failed & (quality >= threshold)).alias("kept"))


def fit(voted: DataFrame) -> Column:
    """Log-odds of a document being good, from its votes ``v0``, ``v1``, ...

    Works on the table of vote patterns, of which there are 3 to the number of rules
    at most; each round returns one row of sums.
    """
    names = [f"v{i}" for i in range(len(RULES))]
    patterns = stage(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    by_vote = [((v, x), F.col(v) == x) for v in names for x in (1, 0, -1)]
    totals = patterns.agg(F.sum("n"), *[F.sum(F.when(is_x, F.col("n")).otherwise(0)) for _, is_x in by_vote]).first()
    n = totals[0] or 0
    weight = PRIOR_WEIGHT * n + 1
    good = n * PRIOR_GOOD
    start = {(v, x): (a, b) for v in names for x, a, b in zip((1, 0, -1), VOTES_ON_GOOD, VOTES_ON_BAD)}
    share = dict(start)
    for _ in range(ROUNDS if n else 0):
        log_odds = _log_odds(good, n, weight, share, names)
        sums = patterns.select("n", *names, (F.col("n") / (1 + F.exp(-log_odds))).alias("g")).agg(
            F.sum("g"), *[F.sum(F.when(is_x, F.col("g")).otherwise(0.0)) for _, is_x in by_vote]).first()
        good = sums[0]
        for (key, _), g, t in zip(by_vote, sums[1:], totals[1:]):
            on_good, on_bad = start[key]
            share[key] = ((g + weight * on_good) / (good + weight), (t - g + weight * on_bad) / (n - good + weight))
    return _log_odds(good, n, weight, share, names)


def _log_odds(good: float, n: int, weight: float, share: dict, names: list[str]) -> Column:
    prior = math.log((good + weight * PRIOR_GOOD) / (n - good + weight * (1 - PRIOR_GOOD)))
    evidence = lambda v: F.element_at(F.array(*[F.lit(math.log(share[v, x][0] / share[v, x][1])) for x in (-1, 0, 1)]),
                                      F.col(v) + 2)
    return reduce(lambda a, b: a + b, map(evidence, names), F.lit(prior))
