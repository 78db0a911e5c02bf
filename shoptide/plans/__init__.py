"""The warehouse's named jobs.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` over the landed
tables in ``tables_dir`` (one Parquet table per topic or word list).  The
functions only build plans; writing is done by ``shoptide.sinks`` or the
command line (``python -m shoptide``).
"""
