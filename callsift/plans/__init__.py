"""Batch jobs and reports.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds
the input tables as ``<name>.parquet``. Queries that write data also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file of the same name contains an equivalent DuckDB query, used as a cross-check.
"""
