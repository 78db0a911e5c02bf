"""shoptide: a PySpark warehouse for an online shop's change capture and click logs.

The library turns landed change-capture topics (JSON change envelopes) and app
log lines into dimension tables, order, cart and refund facts, windowed sales,
traffic and search metrics, and moderated reviews.  Every job is a chain of
DataFrame operators, so Catalyst plans it and the same code runs on a laptop or
a large cluster.

Layout:

* ``sources``   -- readers for the landed topics and word lists, envelope parsing
* ``functions`` -- column expressions: time formatting, JSON image values, text
* ``operators`` -- DataFrame -> DataFrame building blocks (facts, folds, windows)
* ``plans``     -- the named jobs; each takes ``(spark, tables_dir)``
* ``sinks``     -- serving-table, fact-table and dimension-table writers
* ``streaming`` -- Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
