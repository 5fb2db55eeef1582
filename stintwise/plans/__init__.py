"""Named queries over a folder of lap-timing tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy plan.  Queries whose
result can be stated in SQL carry that SQL as a module constant named
``<QUERY>_SQL``, written for DuckDB over views named like the tables; the
test suite compares both.
"""
