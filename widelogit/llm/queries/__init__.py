"""Queries that run the operators on a directory of corpus tables; each takes ``(spark, data_dir)``.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL.
"""
