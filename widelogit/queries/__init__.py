"""Predefined jobs and reports over a directory of the tables in ``widelogit.schemas``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist results write
to ``output``, which defaults to a new directory under the cluster's shared directory. Where a
result can be expressed in SQL, a constant named after the query holds the DuckDB equivalent.
"""
