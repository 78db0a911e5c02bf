"""Helpers the training-data operators share: staged tables, words and tokenizer files."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.session import scratch_dir

# Words are what stands between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ROW = "_row"  # tells rows apart that are equal or share a doc_id


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet under the cluster's shared checkpoint folder and read them back.

    Later steps then see the same rows in the same order however often a task is
    repeated, and read only the columns they need.  Where ``spark.checkpoint.dir``
    is unset, which a single machine allows, a new temporary folder takes its place.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_apart(df: DataFrame, *names: str) -> tuple:
    """``df`` with its columns renamed to c0, c1, ..., clear of those that an operator adds, and the new ``names``.

    ``toDF(*df.columns)`` gives the rows their own names back.
    """
    inner = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*inner), *(inner[df.columns.index(n)] for n in names)


def numbered(df: DataFrame) -> DataFrame:
    """A staged copy of the rows with a number of its own for each, in the column ``ROW``."""
    return stage(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return scratch_dir(spark, name)


def slices(batches, column: int, size: int = 1 << 22):
    """Arrow batches cut into runs of rows whose texts in ``column`` take about ``size`` bytes together.

    A task then holds the words of one run as Python objects at a time, not those of a whole batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of a text, as a long; none for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
