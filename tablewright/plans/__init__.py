"""Batch reports and jobs, one module per subject area.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out``, the directory
for their tables and files, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the module of the same base name. The tests compare the two.
"""
