"""Read tables from a data directory, where table `name` is stored as `name.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlift.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables and return them keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed, repartitioning if needed to parallelize parsing across cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Return larger scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    # Hash partitioning avoids the sort that Spark performs before a round-robin repartition.
    return df.repartition(parallelism, *df.columns[:4])
