"""Streaming ingestion of drop folder files, raw sales and ID-keyed sales."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from starlift.landing.load import Load
from starlift.schemas import FEED_IDS
from starlift.sources.drop_folder import FILE_VERSION_KEY
from starlift.sources.store import TableStore
from starlift.sources.tables import repartition_small_scan
from starlift.streaming.base import StreamJob
from starlift.warehouse.feeds import FeedStaging, typed_keyed_sales
from starlift.warehouse.sync import sync_feed
from starlift.warehouse.tables import Warehouse
from starlift.workspace import Scratch


class FolderStream(StreamJob):
    """Ingests each new file in a drop folder exactly once through a `Load`.

    Each poll appends the folder's new files to an arrivals table, which is the streaming source.
    As a result, the stream detects empty files, hidden files and reused names, never lists the
    archive, and checkpoints one entry per poll instead of one per file. A failed file is skipped
    until it changes; a scheduled load retries it.
    """

    name = "drop_folder"

    def __init__(self, load: Load):
        super().__init__(load.store)
        self.load = load
        self._arrivals = f"{load.store.root}/arrivals"

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of discovered files."""
        # A glob pattern lets the stream be defined before the table exists.
        reader = self.spark.readStream.schema(self.load.folder.listing().schema)
        return reader.parquet(f"{self._arrivals}/*.parquet")

    def catch_up(self, stream: DataFrame) -> None:
        """Resume any interrupted load, then poll the folder and load new files."""
        self.load.resume()
        with Scratch(self.spark) as scratch:
            pending_files = self._untried(self.load.folder.listing())
            new_files, metrics = scratch.measure(pending_files, files=count("*"))
            if metrics["files"]:
                new_files.write.mode("append").parquet(self._arrivals)
        super().catch_up(stream)

    def watch(
        self,
        poll_interval_seconds: float,
        keep_going: Callable[[], bool] = lambda: True,
    ) -> None:
        """Poll the folder and load new files until `keep_going` returns False."""
        self.catch_up(self.arrivals())
        while keep_going():
            time.sleep(poll_interval_seconds)
            self.catch_up(self.arrivals())

    def commit(self, batch: DataFrame, label: str) -> None:
        """Load the batch's files. A replay loads none, as they are already archived or failed."""
        self.load.load(self.load.folder.unchanged(self._untried(batch.distinct())))

    def audit(self) -> DataFrame:
        """Return each file's latest outcome and its number of successful loads."""
        outcome = struct("status", "rows_read", "tickets", "synced")
        return (
            self.load.audit()
            .groupBy("file_path")
            .agg(
                max_by(outcome, "finished_at").alias("latest"),
                count_if(col("status") == "loaded").cast("int").alias("times_loaded"),
            )
            .select(
                "file_path",
                "latest.status",
                "times_loaded",
                "latest.rows_read",
                "latest.tickets",
                "latest.synced",
            )
        )

    def _untried(self, listing: DataFrame) -> DataFrame:
        failed_files = self.load.audit().filter(col("status") == "failed")
        return listing.join(failed_files, FILE_VERSION_KEY, "left_anti")


class SalesStream(StreamJob):
    """Syncs each batch of raw sales, deferring sales for unknown theaters to a later batch."""

    name = "sales_sync"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.store)
        self.warehouse = warehouse

    def commit(self, batch: DataFrame, label: str) -> None:
        sync_feed(self.warehouse, repartition_small_scan(batch), label=label)


class NewKeysStream(StreamJob):
    """Stages ID-keyed sales only from the first delivery containing their five-ID composite key.

    Keys must never expire, so deduplication looks them up in staging rather than using a state
    store that would grow unbounded. Rows must arrive in `source_file` order, but batch boundaries
    do not matter.
    """

    name = "new_keys"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.staging = FeedStaging(store, "keyed_sales")

    def transform(self, stream: DataFrame) -> DataFrame:
        return typed_keyed_sales(stream)

    def commit(self, batch: DataFrame, label: str) -> None:
        with Scratch(self.spark) as scratch:
            self.staging.append(
                scratch.keep(batch), list(FEED_IDS), continued=True, label=label
            )

    def audit(self) -> DataFrame:
        """Return the staging audit with the count of distinct keys first seen in each delivery."""
        keys = self.staging.rows().select("source_file", *FEED_IDS).distinct()
        new_key_counts = keys.groupBy("source_file").agg(
            count(lit(1)).alias("new_keys")
        )
        return (
            self.staging.audit()
            .join(new_key_counts, "source_file", "left")
            .fillna(0, ["new_keys"])
        )
