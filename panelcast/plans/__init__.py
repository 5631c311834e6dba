"""Predefined jobs over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Most modules have a companion ``*_sql`` module with equivalent DuckDB reference queries. The
tests compare each job's output with its reference query.
"""
