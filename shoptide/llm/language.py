"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences of a language, commonest first.
A text gets a list of its own, and its distance to a language adds up how far out of
place each of its sequences stands in the language's profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER_BITS = 21  # three code points fit one integer
SPAN = 1 << 20  # letters counted at once; bounds memory only
TEXTS = 100  # texts whose counts are added up before they leave a task
CODE_POINTS = 0x110000
GUESS = "_guess"
MOST_LANGUAGES = 10_000  # bounds the profiles that every task receives


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


def _added(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not values:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(values), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of one to three letters in a text, as numbers, and their counts.

    Letters count in lower case.  A word's start and end are part of its sequences, as
    a blank; no sequence crosses from one word to the next.
    """
    code = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    code = np.concatenate([[0], np.where(_is_letter()[code], code, 0), [0]]).astype(np.uint32)
    code = code[np.append(True, (code[1:] > 0) | (code[:-1] > 0))]
    values, counts = [], []
    for i in range(0, len(code), SPAN):
        one = code[i:i + SPAN + 2].astype(np.int64)
        two = (one[:-1] << LETTER_BITS) | one[1:]
        three = ((two[:-1] << LETTER_BITS) | one[2:])[:SPAN]
        for grams in (one[:SPAN][one[:SPAN] > 0], two[:SPAN], three[one[1:1 + len(three)] > 0]):
            found = np.unique(grams, return_counts=True)
            values.append(found[0])
            counts.append(found[1])
    return _added(values, counts) if len(code) > 1 else _added([], [])


def profiles(docs: DataFrame, size: int = 300, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``size`` most frequent letter sequences of each language: lang, gram, place (from 0).

    Sequences are counted over the whole texts of all rows that name a language; of
    equally frequent ones the smaller number goes first.
    """
    def batches(it):
        for batch in it:
            for name in pc.unique(batch.column(0)):
                texts = batch.column(1).filter(pc.equal(batch.column(0), name))
                for i in range(0, len(texts), TEXTS):
                    found = [sequences(t) for t in texts[i:i + TEXTS].to_pylist()]
                    grams, counts = _added([f[0] for f in found], [f[1] for f in found])
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(grams)), pa.array(grams), pa.array(counts)],
                                                     ["lang", "gram", "n"])

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = known.mapInArrow(batches, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place")


def identify(docs: DataFrame, known: DataFrame, size: int = 300, text: str = "text", into: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the language whose profile is nearest to a text's own, and how near it is, from 0 to 1.

    ``known`` are ``profiles`` of the same ``size``.  A sequence that a profile lacks
    is out of place by ``size``; a score of 1 means that none is out of place.  Of
    equally near languages the first by name is taken.  A text that is null or has no
    letter gets ``und`` and 0, as does every text where no language is known.  All
    rows and columns are kept; ``into`` and ``score`` must be new names.
    """
    clash = {into, score, GUESS} & set(docs.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already; name others")
    rows = known.limit(MOST_LANGUAGES * size + 1).collect()
    if len(rows) > MOST_LANGUAGES * size:
        raise ValueError(f"profiles of more than {MOST_LANGUAGES} languages")
    names = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    places = np.full((len(names), len(grams) + 1), -1, np.int32)  # the last column stands for all other sequences
    if rows:
        places[np.searchsorted(names, [r.lang for r in rows]), np.searchsorted(grams, [r.gram for r in rows])] = [
            r.place for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast((names, grams, places))

    def nearest(value: str | None) -> tuple[str, float]:
        names, grams, places = shared.value
        own, counts = sequences(value)
        if not names or not len(own):
            return UNKNOWN, 0.0
        own = own[np.lexsort((own, -counts))[:size]]
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        there = places[:, at]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(distance))
        return names[best], 1 - float(distance[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(GUESS, guess(text)).select(
        *docs.columns, F.col(f"{GUESS}.lang").alias(into), F.col(f"{GUESS}.score").alias(score))
