"""Spark jobs, organized by subject area.

A job is a function of ``(spark, data_dir)`` that reads raw tables from ``data_dir`` and
returns its result. Jobs that write tables also accept ``warehouse_dir``; if it is omitted, they use
a new warehouse in the session's shared directory. Each area's ``duckdb_sql`` module provides
equivalent SQL queries, which the tests use as a reference for the job results.
"""
