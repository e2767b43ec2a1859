"""Predefined analyses over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes
goes to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides equivalent
DuckDB SQL queries for the matching Spark module, which the tests use as an independent cross-check.
"""
