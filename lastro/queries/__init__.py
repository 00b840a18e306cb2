"""Predefined jobs and queries. Each takes a SparkSession and the directory of the feed tables.

Jobs write to a new scratch directory by default, so they can run at any time without affecting a
real warehouse. To persist their output, pass a warehouse as ``storage`` or a directory as
``destination``. The ``sql`` directory contains equivalent DuckDB queries used by the tests.
"""
