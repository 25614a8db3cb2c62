"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables put them in a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the matching ``*_sql`` module holds a DuckDB reference query, and the tests compare the two.
"""
