"""Predefined queries over a directory of Parquet extracts, each a function of (spark, data_dir).

Queries that can be expressed in SQL have a `<QUERY>_SQL` constant with the DuckDB equivalent,
which reads views named after the extracts. Tests compare each query with its reference SQL.
"""
