"""Job definitions for each feed.

Each function with the signature ``(spark, data_dir)`` runs one job on a directory of Parquet
tables, writes any output to the shared directory, and returns its result. Deployments call the
underlying code, which takes DataFrames and paths instead. Each companion ``<module>_sql`` module
defines equivalent DuckDB queries that the tests use as a reference.
"""
