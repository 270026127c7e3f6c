"""Track load progress as commits, so that any process can resume an interrupted load."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from starlift.sources.store import TableStore, Transaction
from starlift.sources.tables import empty_dataframe
from starlift.warehouse.sync import DELIVERY_AUDIT
from starlift.workspace import utc_now

LISTED_FILES = "listed_files"
FILE_STEPS = "file_steps"

LOADED = "loaded"
# Listed in step order, which matches their alphabetical order.
READ_FAILED = "read_failed"
STAGING_FAILED = "staging_failed"
SYNC_FAILED = "sync_failed"

# Status fields a step can record for a file. `sales_in` is the commit containing the rows to sync.
_FILE_STATUS_SCHEMA = (
    "file_path string, failure struct<outcome: string, problem: string>, key_set int, "
    "rows_read bigint, tickets bigint, rows_staged bigint, sales_in string, facts_added bigint"
)
_LISTED, _AUDITED = "listed", "audited"


def build_failure(outcome: str, reason: Column | str) -> Column:
    """Build the `failure` struct for a failed file."""
    return struct(lit(outcome).alias("outcome"), lit(reason).alias("problem"))


@dataclass(frozen=True)
class Journal:
    """The commit log of one load, identified by the `started` timestamp stored on all its rows."""

    store: TableStore
    started: datetime

    @classmethod
    def begin(cls, store: TableStore, manifest: DataFrame) -> Journal:
        """Start a new load by committing its file manifest."""
        journal = cls(store, utc_now())
        with store.transaction(journal._label(_LISTED)) as txn:
            txn.write(LISTED_FILES, manifest)
        return journal

    @classmethod
    def unfinished(cls, store: TableStore) -> list[Journal]:
        """Return the journals of loads that have files and were never closed, oldest first."""
        start_times = (
            label.split("/")[0]
            for label in store.commits()
            if label.endswith(f"/{_LISTED}")
        )
        journals = (
            cls(store, datetime.fromisoformat(start_time)) for start_time in start_times
        )
        return [journal for journal in journals if journal.is_open]

    @property
    def is_open(self) -> bool:
        commits = self.store.commits()
        return (
            self._label(_AUDITED) not in commits
            and commits[self._label(_LISTED)][0].rows > 0
        )

    def step_label(self) -> str:
        """Generate a unique label for a new commit in this load."""
        return self._label(uuid4().hex)

    def closing(self) -> AbstractContextManager[Transaction]:
        """Open the transaction for the load's final commit."""
        return self.store.transaction(self._label(_AUDITED))

    def figure(self, name: str) -> int:
        """Return a metric from the final commit, or 0 for a load with no files."""
        final_writes = self.store.commits().get(self._label(_AUDITED), [])
        return sum(write.figures[name] for write in final_writes)

    def note(self, txn: Transaction, files: DataFrame) -> None:
        """Record a step's status for `files`, ignoring columns outside the status schema."""
        empty_df = empty_dataframe(self.store.spark, _FILE_STATUS_SCHEMA)
        statuses = files.select(
            [name for name in empty_df.columns if name in files.columns]
        )
        txn.write(FILE_STEPS, empty_df.unionByName(statuses, allowMissingColumns=True))

    def listed(self) -> DataFrame:
        """Read the load's file manifest."""
        return self.store.read(LISTED_FILES, self._label(_LISTED))

    def progress(self) -> DataFrame:
        """Merge all step statuses into one row per manifest file, keeping the earliest failure."""
        commits = self.store.commits()
        label_prefix = self._label("")
        writes = [
            write
            for label in commits
            if label.startswith(label_prefix)
            for write in commits[label]
        ]
        empty_df = empty_dataframe(self.store.spark, _FILE_STATUS_SCHEMA)
        statuses = self.listed().unionByName(empty_df, allowMissingColumns=True)
        audit_columns = [
            "source_file AS file_path",
            "rows_loaded + late_loaded AS facts_added",
        ]
        for table, columns in {
            FILE_STEPS: ["*"],
            DELIVERY_AUDIT: audit_columns,
        }.items():
            if table_writes := [write for write in writes if write.table == table]:
                updates = self.store.scan(*table_writes).selectExpr(columns)
                statuses = statuses.unionByName(updates, allowMissingColumns=True)
        agg_exprs = (
            F.min(name).alias(name) for name in statuses.drop("file_path").columns
        )
        return statuses.groupBy("file_path").agg(*agg_exprs)

    def unstaged(self, files: DataFrame) -> DataFrame:
        """Filter `files` to those pending staging: not staged, with no read or staging failure."""
        is_staged_or_failed = isnotnull("rows_staged") | (
            col("failure.outcome") != SYNC_FAILED
        )
        return files.join(
            self.progress().filter(is_staged_or_failed), "file_path", "left_anti"
        )

    def unsynced(self, files: DataFrame | None = None) -> DataFrame:
        """Return files with unsynced sales and no failure, optionally restricted to `files`."""
        is_pending = isnotnull("sales_in") & isnull("facts_added") & isnull("failure")
        pending_files = (
            self.progress().filter(is_pending).select("file_path", "sales_in")
        )
        return (
            pending_files
            if files is None
            else pending_files.join(files, "file_path", "left_semi")
        )

    def _label(self, step: str) -> str:
        return f"{self.started.isoformat(timespec='microseconds')}/{step}"
