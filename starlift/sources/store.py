"""Parquet table store with atomic multi-table commits.

Every write goes to a new directory, `<root>/<table>/write=<id>`, and becomes visible only once a
commit file in `<root>/_commits` references it. A failed job leaves orphaned directories that are
never read, and no data is overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from starlift.sources.filesystem import resolve_filesystem, qualify_path
from starlift.sources.tables import empty_dataframe
from starlift.workspace import new_temp_path, side_by_side


@dataclass(frozen=True)
class TableWrite:
    """Metadata for one write to a table. `rows` is None for linked data, which is not counted."""

    table: str
    path: str
    schema: dict[str, Any]
    rows: int | None
    replaces: bool = False
    figures: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """The committed tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._filesystem, self._log = resolve_filesystem(f"{self.root}/_commits")
        self._commits: dict[str, list[TableWrite]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> TableStore:
        """Create an empty store in the session's shared temporary directory."""
        return cls(spark, new_temp_path(spark, purpose))

    def commits(self) -> dict[str, list[TableWrite]]:
        """Return each commit's writes keyed by label, oldest first."""
        commits = dict(self._commits)
        while self._exists(path := self._commit_file(len(commits))):
            with self._filesystem.open_input_stream(path) as stream:
                log_entry = json.loads(stream.read())
            commits[log_entry["label"]] = [
                TableWrite(**write) for write in log_entry["writes"]
            ]
        self._commits = commits
        return commits

    def writes(self, table: str) -> list[TableWrite]:
        """Return the writes that make up the table's current snapshot."""
        active_writes: list[TableWrite] = []
        for writes in self.commits().values():
            for write in writes:
                if write.table == table:
                    active_writes = (
                        [write] if write.replaces else [*active_writes, write]
                    )
        return active_writes

    def has_rows(self, table: str) -> bool:
        """Return False if the table is known to be missing or empty. Runs no Spark job."""
        return any(write.rows != 0 for write in self.writes(table))

    def read(self, table: str, label: str | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the rows written by commit `label`.

        Later commits do not affect the returned DataFrame.
        """
        writes = self.writes(table) if label is None else self.commits()[label]
        writes = [write for write in writes if write.table == table]
        if not writes:
            raise LookupError(f"There is no table {table} in {self.root}")
        return self.scan(*writes)

    def scan(self, *writes: TableWrite) -> DataFrame:
        """Read the given writes of a single table, whether or not they are committed."""
        schema = StructType.fromJson(writes[-1].schema)
        if paths := [write.path for write in writes if write.rows]:
            reader = self.spark.read.option(
                "basePath", f"{self.root}/{writes[-1].table}"
            )
            managed_df = reader.schema(schema).parquet(*paths)
        else:
            managed_df = empty_dataframe(self.spark, schema)
        linked_dfs = [
            self.spark.read.schema(StructType.fromJson(write.schema)).parquet(
                write.path
            )
            for write in writes
            if write.rows is None
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            linked_dfs,
            managed_df.select(schema.names),
        )

    @contextmanager
    def transaction(self, label: str | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit its writes if the block exits without an exception.

        A label can be committed only once, so a restarted job can use it to skip completed work.
        """
        label = label or uuid4().hex
        commits = self.commits()
        if label in commits:
            raise ValueError(f"{label} has already been committed to {self.root}")
        txn = Transaction(self)
        yield txn
        self._publish(
            len(commits), {"label": label, "writes": list(map(asdict, txn.writes))}
        )

    def append(self, **tables: DataFrame) -> None:
        """Append to several tables in one commit."""
        with self.transaction() as txn:
            txn.write_all(tables)

    def replace(self, **tables: DataFrame) -> None:
        """Replace several tables in one commit."""
        with self.transaction() as txn:
            txn.write_all(tables, replace=True)

    def _publish(self, version: int, log_entry: Mapping[str, Any]) -> None:
        self._filesystem.create_dir(self._log)
        temp_path = f"{self._log}/{uuid4().hex}.draft"
        with self._filesystem.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(log_entry).encode())
        if self._exists(self._commit_file(version)):
            raise RuntimeError(
                f"Another writer changed {self.root}; nothing was committed"
            )
        self._filesystem.move(temp_path, self._commit_file(version))

    def _commit_file(self, version: int) -> str:
        return f"{self._log}/{version:010d}.json"

    def _exists(self, path: str) -> bool:
        return self._filesystem.get_file_info(path).type != fs.FileType.NotFound


class Transaction:
    """A set of writes committed atomically. Multiple threads may write concurrently."""

    def __init__(self, store: TableStore):
        self.store = store
        self.writes: list[TableWrite] = []

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        replace: bool = False,
        partition_by: Sequence[str] = (),
        figures: Mapping[str, Column] | None = None,
    ) -> TableWrite:
        """Append to or replace a table, observing the metrics in `figures` during the write."""
        path = f"{self.store.root}/{table}/write={uuid4().hex}"
        observation = Observation()
        aggregates = {"rows": count(lit(1)), **(figures or {})}
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        df.write.partitionBy(*partition_by).parquet(path)
        metrics = dict(observation.get)
        write = TableWrite(
            table, path, df.schema.jsonValue(), metrics.pop("rows"), replace, metrics
        )
        self.writes.append(write)
        return write

    def write_all(
        self, tables: Mapping[str, DataFrame], *, replace: bool = False
    ) -> None:
        """Write independent tables concurrently."""
        jobs = (
            partial(self.write, name, df, replace=replace)
            for name, df in tables.items()
        )
        side_by_side(self.store.spark, *jobs)

    def rows_written(self, table: str) -> int:
        """Return the number of rows this transaction has written to a table."""
        return sum(write.rows or 0 for write in self.writes if write.table == table)

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Initialize a table from external Parquet data without copying or modifying it."""
        self.writes.append(
            TableWrite(table, path, schema.jsonValue(), None, replaces=True)
        )

    def clear(self, table: str, schema: StructType) -> None:
        """Create an empty table, or truncate an existing one."""
        self.writes.append(TableWrite(table, "", schema.jsonValue(), 0, replaces=True))
