"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write data use a new scratch directory; run the jobs directly for persistent output.
Each ``_sql`` module is an independent DuckDB SQL reference implementation of the corresponding
query module, used to verify its results in tests.
"""
