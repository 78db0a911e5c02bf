"""Lookups against dimension tables and word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: dict[str, str],
           how: str = "left") -> DataFrame:
    """Copy ``columns`` (dimension column -> output name) from the dimension
    row whose ``dim_key`` equals the fact's ``fact_key``.

    ``how="left"`` keeps facts whose key is unknown with null attributes;
    ``how="inner"`` drops them.  The dimension is reduced to its key and the
    copied columns before the join, so only those move.
    """
    slim = dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(c).alias(o) for c, o in columns.items()])
    joined = facts.join(slim, facts[fact_key] == slim["_dim_key"], how)
    return joined.drop("_dim_key")


def mark_members(df: DataFrame, column: str, terms: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: the value of ``column`` is exactly a term of the
    word list.  Null or empty values are never members.

    A left join to the distinct terms, so the list may be of any size; when
    it is small the planner broadcasts it.
    """
    members = terms.select(F.col("term").alias("_term")).filter(
        F.col("_term").isNotNull() & (F.col("_term") != "")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(members, df[column] == members["_term"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_term", "_hit")
