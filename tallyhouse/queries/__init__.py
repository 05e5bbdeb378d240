"""Entry points for running every job and report on a directory of Parquet tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. It never modifies the input
directory: all writes go to a new path under ``spark.checkpoint.dir``. If the result can be
expressed in SQL, ``sql/<name>.sql`` holds the equivalent DuckDB query.
"""
