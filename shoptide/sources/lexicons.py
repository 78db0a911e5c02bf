"""Word lists: the blocked review list, the sensitive-word file and the
search segment dictionary, one term per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources import topics

BLOCKED = "blocked"
SENSITIVE = "sensitive"
SEGMENT = "segment"


def lexicon_terms(lines: DataFrame) -> DataFrame:
    """Distinct ``(lexicon, term)``: terms trimmed of white space, empty lines dropped.

    Case is kept; matching decides whether it matters.
    """
    term = F.regexp_replace(F.col("term"), r"(?U)^\s+|\s+$", "")
    return (
        lines.select("lexicon", term.alias("term"))
        .filter(F.col("term").isNotNull() & (F.length("term") > 0))
        .distinct()
    )


def read_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_terms(topics.read_table(spark, tables_dir, topics.LEXICONS))


def terms_of(lexicon_df: DataFrame, lexicon: str) -> DataFrame:
    return lexicon_df.filter(F.col("lexicon") == lexicon).select("term")
