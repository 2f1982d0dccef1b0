"""Entry points that run each job and report on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with monetary columns as doubles.
Anything a job writes goes to a new directory under ``spark.checkpoint.dir``.

A constant ending in ``_SQL`` is the DuckDB reference SQL for the query above it, and runs on views
named after the tables. The tests check each query's result against its reference SQL.
"""
