"""Named queries: each reads input tables from a folder and composes operators.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet`` each).  Where a query's
result can be stated in SQL, the module also holds that statement as a
constant named after what it computes; tests run it in DuckDB over the same
tables and compare.
"""
