"""Session settings the jobs depend on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on.  Times in the data are UTC epoch
# milliseconds and all day and window labels are UTC; AQE re-plans joins and
# splits skewed shuffle partitions (one device or user may hold a large share
# of all rows).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep lineage cuts, staged tables and stream checkpoints under it, so
    they survive the loss of an executor.  The setting belongs to the cluster; where
    it is unset, which a single machine allows, a new temporary folder takes its place.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reuse(df):
    """Materialise an intermediate that several branches of one job read.

    Spark re-runs a shared sub-plan once per branch unless the branches happen
    to produce identical exchanges; column pruning below a window or an
    aggregate usually prevents that.  The intermediate is written once to the
    shared checkpoint folder and read by every branch, which also cuts its
    lineage, so a lost executor recomputes from the written copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse_small(df):
    """``reuse`` for dimension-sized results (dictionary, folded reference tables)."""
    return reuse(df)
