"""Predefined queries over Parquet tables, each taking a SparkSession and a data directory.

Duplicate rows are counted, and NaN and infinite values are treated as missing. Queries that publish
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory has plain SQL equivalents of many queries, which the tests run on DuckDB.
"""
