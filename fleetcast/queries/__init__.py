"""Predefined queries over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in SQL,
a DuckDB statement follows the function as an independent reference implementation, and the tests
compare the two. Queries that fit tree models use ``TreeSettings.quick``; the jobs in
:mod:`fleetcast.plans` default to production sizes. Any output is written to a new directory on
the session's shared storage.
"""
