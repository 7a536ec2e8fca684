"""Named queries over a directory of the site's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output files go to a scratch
directory that exists for the lifetime of the application. Where a query can be expressed in SQL,
the matching ``*_sql`` module defines a DuckDB reference query, and the tests compare the results.
"""
