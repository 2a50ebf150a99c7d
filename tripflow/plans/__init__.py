"""Batch jobs and reports that connect operators to sources and stores.

A *job* takes its inputs and the stores that it writes to. A *query* takes ``(spark, data_dir)``,
reads the standard tables in that directory and returns a DataFrame. Any output is written under
``output_dir``, which defaults to a new directory in the shared workspace. Each ``*_sql`` module
holds DuckDB reference queries that independently verify the corresponding Spark module.
"""
