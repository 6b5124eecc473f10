"""Predefined queries over a directory of input tables.

Each takes a SparkSession and the data directory, and returns a DataFrame. Queries that write data
use a new workspace under `spark.checkpoint.dir`. A module's `_sql` counterpart computes the same
results in DuckDB SQL, as an independent reference implementation for the tests.
"""
