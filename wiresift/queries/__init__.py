"""Predefined queries over a directory of the standard Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job
write its output to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB SQL
reference implementations of the queries with exactly defined results, which the tests compare against.
"""
