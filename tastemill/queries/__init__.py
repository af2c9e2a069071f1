"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to
a new subdirectory of the checkpoint directory. Each ``*_sql`` module holds the DuckDB reference
SQL for its companion module, which the tests use to verify the results.
"""
