"""Predefined queries over the Parquet tables in a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take ``out_dir``, which
defaults to a scratch directory. The ``*_SQL`` constant next to each query is a reference implementation in plain
DuckDB SQL, not optimized for scale; the tests check that both return the same result.
"""
