"""Predefined queries over a directory of trip tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write
output use a new scratch directory. The ``*_sql`` modules provide equivalent DuckDB SQL as an
independent check of the results.
"""
