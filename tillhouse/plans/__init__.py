"""Pipeline jobs and reports, with one package per subject area.

Each package's `queries` module exposes them as functions of `(spark, data_dir)`, where `data_dir`
holds the staged Parquet tables. Queries that write data use the shared scratch directory.
"""
