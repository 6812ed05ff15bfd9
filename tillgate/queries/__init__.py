"""Entry points that run each job and report against a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is read-only: a job that
writes gets a new directory under ``spark.checkpoint.dir``, whose path is logged. Where the result can be expressed
in plain SQL, the function has a matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two.
"""
