"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the project's tables as
``<name>.parquet``.  The ``*_SQL`` constants beside the jobs state the same
results in SQL over those tables (used by the test-suite with DuckDB).
"""
