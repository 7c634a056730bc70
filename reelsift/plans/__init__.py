"""Named queries. Each takes ``(spark, data_dir)``, reads the input tables from ``data_dir`` and returns a DataFrame.

Queries that persist tables write them to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB reference implementations of its sibling module's queries, which the tests use for expected results.
"""
