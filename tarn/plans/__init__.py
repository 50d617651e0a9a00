"""Predefined jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables, and returns a DataFrame.

Jobs that write also take ``warehouse_dir``, which defaults to a new warehouse in the shared scratch directory.
A ``<job>.sql`` file next to each job defines the result that the tests expect, in plain DuckDB SQL.
"""
