"""Predefined queries over a data directory, each a function of (spark, data_dir).

Queries connect the input tables to the library. Those that run a job write its tables to a new
scratch directory; to persist the tables, call the job directly or use the CLI. Each query has a
single-node reference implementation in DuckDB SQL alongside it, which the tests compare against.
"""
