"""Named queries over a folder of input tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``<name>.parquet``) and runs the
operators.  Where a query's result can be stated in SQL, a constant named
``<QUERY>_SQL`` beside it gives that statement for DuckDB over the same tables
(registered as views under their names); the tests compare the two.
"""
