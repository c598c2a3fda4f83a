"""Ready-to-run reports over a directory of Parquet tables.

A report is a function that takes ``(spark, data_dir)`` and returns a DataFrame; its dates and
cohort come from ``defaults``. Where a report can be expressed in SQL, a sibling ``*_sql`` module
provides a readable DuckDB reference query that the tests compare the Spark output against.
"""
