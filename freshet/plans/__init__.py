"""Batch jobs and reports.

Each job takes a Spark session and a data directory and returns a DataFrame. Jobs that write output
accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module
has a ``*_sql`` counterpart with DuckDB reference queries that the tests compare against.
"""
