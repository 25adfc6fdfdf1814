"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new directory in shared storage.
The ``sql`` directory contains equivalent DuckDB queries for many jobs, used to cross-check their results.
"""
