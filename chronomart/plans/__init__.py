"""Warehouse jobs and queries.

A query is a function of `(spark, data_dir)` that reads the Parquet tables in one directory and returns a
DataFrame. Queries that persist tables write them to an isolated warehouse in the shared scratch directory.
Each module has a companion `*_sql` module with the equivalent DuckDB SQL, used by the tests.
"""
