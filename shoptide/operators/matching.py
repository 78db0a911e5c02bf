"""Finding word-list terms inside text.

An Aho-Corasick automaton is built once per task from a broadcast copy of the
list and applied to Arrow batches, so matching stays linear in the text whatever
the list's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shoptide.functions.text import HAN


def leftmost_longest(text: str, automaton) -> list[str]:
    """Non-overlapping matches in text order, the longest at each start.

    ``automaton`` holds lower-cased terms mapped to themselves; ``text`` is
    lower-cased first.
    """
    low = text.lower()
    best_at: dict[int, str] = {}
    for end, term in automaton.iter(low):
        start = end - len(term) + 1
        if len(term) > len(best_at.get(start, "")):
            best_at[start] = term
    out, pos = [], 0
    for start in sorted(best_at):
        if start >= pos:
            out.append(best_at[start])
            pos = start + len(best_at[start])
    return out


def find_terms(df: DataFrame, text_col: str, terms: list[str], out: str) -> DataFrame:
    """Add ``out`` (array of matched terms, lower-cased) using a broadcast
    Aho-Corasick automaton; null text gives an empty array."""
    import ahocorasick

    lowered = sorted({t.lower() for t in terms if t})
    shared = df.sparkSession.sparkContext.broadcast(lowered)
    schema = StructType(df.schema.fields + [StructField(out, ArrayType(StringType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for t in shared.value:
            automaton.add_word(t, t)
        if len(automaton):
            automaton.make_automaton()
        for pdf in batches:
            texts = pdf[text_col]
            pdf[out] = [leftmost_longest(t, automaton) if isinstance(t, str) and len(automaton) else []
                        for t in texts]
            yield pdf

    return df.mapInPandas(run, schema)


def segment(text: str, automaton, token) -> list[str]:
    """Tokens of lower-cased ``text``: the longest dictionary term starting at
    a position, else one Han character, else a maximal run of non-Han
    letters and digits; everything else separates.  ``token`` matches the last two,
    and the dictionary holds Han terms only."""
    low = text.lower()
    best_at: dict[int, str] = {}
    if len(automaton):
        for end, term in automaton.iter(low):
            start = end - len(term) + 1
            if len(term) > len(best_at.get(start, "")):
                best_at[start] = term
    out, i = [], 0
    while found := token.search(low, i):
        out.append(best_at.get(found.start()) or found.group())
        i = found.start() + len(out[-1])
    return out


def segment_with_automaton(df: DataFrame, text_col: str, terms: list[str], keep: list[str]) -> DataFrame:
    """One row per token (``keep`` columns, 1-based ``pos``, ``keyword``) using
    a broadcast Aho-Corasick automaton of the dictionary's terms."""
    import ahocorasick
    import regex

    shared = df.sparkSession.sparkContext.broadcast(sorted(set(terms)))
    kept = [f for f in df.schema.fields if f.name in keep]
    schema = StructType(kept + [StructField("pos", IntegerType()), StructField("keyword", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for t in shared.value:
            automaton.add_word(t, t)
        if len(automaton):
            automaton.make_automaton()
        token = regex.compile(rf"[{HAN}]|(?:(?![{HAN}])[\p{{L}}\p{{N}}])+")
        for pdf in batches:
            rows = {name: [] for name in keep}
            pos, words = [], []
            for rec in pdf.itertuples(index=False):
                text = getattr(rec, text_col)
                if not isinstance(text, str):
                    continue
                for k, tok in enumerate(segment(text, automaton, token), 1):
                    for name in keep:
                        rows[name].append(getattr(rec, name))
                    pos.append(k)
                    words.append(tok)
            if not pos:
                continue
            out = {name: pd.Series(rows[name], dtype=pdf[name].dtype) for name in keep}
            out["pos"] = pd.Series(pos, dtype="int32")
            out["keyword"] = pd.Series(words, dtype=object)
            yield pd.DataFrame(out, columns=[*keep, "pos", "keyword"])

    return df.select(*keep, text_col).mapInPandas(run, schema)
