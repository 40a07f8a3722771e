"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains ``<table>.parquet`` for the tables described in the README. Queries that also write results
take an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.

A companion ``<module>_sql`` module provides DuckDB reference SQL for the queries that can be expressed in SQL.
The tests compare query results against that reference SQL.
"""
