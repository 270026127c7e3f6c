"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory is read-only and holds the tables of `starlift.schemas` as `<name>.parquet`.
Jobs write all output to a new directory under `spark.checkpoint.dir`.
"""
