"""Utilities for shared intermediate storage and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from starlift.sources.filesystem import resolve_filesystem, qualify_path


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the folder that `spark.checkpoint.dir` names, which all executors share.

    Without that setting a local session uses its SQL warehouse folder. A cluster raises instead, as
    that folder lies on one machine by default.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return f"{qualify_path(spark, base_dir)}/{purpose}-{uuid4().hex}"


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write `rows` to shared storage that outlives this call and survives executor loss."""
    return written(rows, new_temp_path(rows.sparkSession, purpose))


class IntermediateTables:
    """Materializes intermediate tables in a new shared directory.

    A materialized table has truncated lineage, survives executor loss and is computed only once.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = new_temp_path(spark, purpose)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize `rows` as Parquet."""
        return written(rows, f"{self._folder}/{uuid4().hex}")

    def keep_by(self, rows: DataFrame, key: str, buckets: int) -> DataFrame:
        """Materialize `rows` bucketed by `key`, so grouping by that key avoids a shuffle."""
        spark = rows.sparkSession
        table_name = f"starlift_{uuid4().hex}"
        writer = rows.write.format("parquet").bucketBy(buckets, key)
        writer.saveAsTable(table_name, path=f"{self._folder}/{table_name}")
        try:
            return spark.table(table_name)
        finally:
            # Dropping an external table only removes its catalog entry. The returned DataFrame
            # retains the file location and bucket spec.
            spark.sql(f"DROP TABLE {table_name}")

    def measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` and collect aggregate metrics in the same pass."""
        observation = Observation()
        metrics = (expr.alias(name) for name, expr in aggregates.items())
        return self.keep(rows.observe(observation, *metrics)), observation.get


class Scratch(IntermediateTables):
    """`IntermediateTables` whose directory is created on context entry and deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "scratch")

    def __enter__(self) -> Scratch:
        filesystem, path = resolve_filesystem(self._folder)
        filesystem.create_dir(path)
        return self

    def __exit__(self, *_: object) -> None:
        filesystem, path = resolve_filesystem(self._folder)
        filesystem.delete_dir(path)


def side_by_side(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all jobs to finish before propagating any exception.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def load_time(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal that is stable across retries. Defaults to `utc_now()`."""
    return lit((timestamp or utc_now()).isoformat()).cast("timestamp_ntz")
