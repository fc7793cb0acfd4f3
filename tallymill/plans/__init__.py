"""Jobs and reports, one package per domain.

Functions whose first parameters are `(spark, tables)` read the raw Parquet tables in the `tables`
folder and return their result. Those that also write take an `output` folder, which defaults to a
new folder under `spark.checkpoint.dir`. Each package's `sql` module has equivalent DuckDB queries,
which the tests use as a reference.
"""
