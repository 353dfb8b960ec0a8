"""Predefined queries over a directory containing the shop's tables as `<name>.parquet`.

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
output to a new directory under `spark.checkpoint.dir`. Each module has a matching `<module>_sql.py` with equivalent
DuckDB SQL, which the tests use as a reference.
"""
