"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Where a query can be expressed in SQL, the matching ``*_sql`` module provides a simple DuckDB
reference implementation. The tests compare each query's output with its reference SQL.
"""
