"""Shared streaming components: exactly-once micro-batch commits and an upsert table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from starlift.sources.store import TableStore, Transaction


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and output in one store.

    Spark replays the last micro-batch after a failure. Each batch is committed under a label built
    from the job name and batch ID, so batches that are already committed are skipped.
    """

    name: str
    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, label: str) -> None:
        """Commit one micro-batch of the transformed stream under `label`."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        checkpoint_path = f"{self.store.root}/_checkpoints/{self.name}"
        return writer.foreachBatch(self._commit_once).start(
            checkpointLocation=checkpoint_path
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{self.name}:{batch_id}"
        if label not in self.store.commits():
            self.commit(batch, label)
        elif self.output_mode == "update":
            # Spark only updates its state store if the batch is evaluated.
            batch.write.format("noop").mode("append").save()


class UpsertTable:
    """A merge-on-read table with one row per `key`, where upserts write only the changed rows.

    Reads return the latest version of each row. Every `compact_after` updates, the table is
    compacted to drop older versions.
    """

    def __init__(
        self, store: TableStore, name: str, key: Sequence[str], compact_after: int = 32
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.compact_after = compact_after

    def update(self, txn: Transaction, updates: DataFrame) -> DataFrame:
        """Upsert `updates` and return the written rows."""
        versioned = updates.withColumn("_version", lit(len(self.store.commits())))
        upserted = self.store.scan(txn.write(self.name, versioned)).drop("_version")
        if len(self.store.writes(self.name)) >= self.compact_after:
            compacted = self.read(txn).withColumn("_version", lit(-1))
            txn.write(self.name, compacted, replace=True)
        return upserted

    def read(self, txn: Transaction | None = None) -> DataFrame:
        """Return the latest row per key, including uncommitted writes from `txn` if given."""
        uncommitted_writes = [
            w for w in (txn.writes if txn else []) if w.table == self.name
        ]
        versions = self.store.scan(*self.store.writes(self.name), *uncommitted_writes)
        values = struct(*versions.drop(*self.key, "_version").columns)
        latest = versions.groupBy(self.key).agg(
            max_by(values, "_version").alias("latest")
        )
        return latest.select(*self.key, "latest.*")
