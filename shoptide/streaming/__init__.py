"""Structured Streaming forms of the jobs.

Each job reads a landed topic as a stream, applies the same operators as the
batch job, and writes with a checkpoint so a restart resumes without loss or
duplicates.  Checkpoints and tables belong under the cluster's shared folder
(``spark.checkpoint.dir``), never on a machine-local disk.
"""
