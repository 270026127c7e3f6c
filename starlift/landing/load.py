"""End-to-end load of a drop folder: read, clean, stage, sync, archive and audit.

The result is equivalent to loading the files sequentially in name order, but the number of Spark
jobs does not depend on the file count. Files containing sales are staged and synced first. The
others follow, and their id lookups ignore dimension members added by files that sort after them.

Each step is committed to the load's `Journal`, so a new process can resume after a crash. If a step
raises, its files are bisected and retried until only the failing ones are excluded.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starlift.functions.text import STAGING_PREFIX
from starlift.landing.cleaning import CleaningOptions, FileCleaner, null_counts
from starlift.landing.journal import (
    LOADED,
    READ_FAILED,
    STAGING_FAILED,
    SYNC_FAILED,
    Journal,
    build_failure,
)
from starlift.landing.planning import Targets, split_by_dependencies, plan_load
from starlift.landing.staging import STAGED_ROWS, FileStaging, plan_staging
from starlift.operators.joins import lookup_join
from starlift.operators.ranges import split_into_ranges
from starlift.schemas import DIMENSION_TABLES, FACTS, SALES_CELLS
from starlift.sources.drop_folder import DropFolder
from starlift.sources.intake import REJECTED_LINES, Intake, read_blocks
from starlift.sources.store import TableStore
from starlift.sources.tables import empty_dataframe
from starlift.warehouse.sync import sync_feed
from starlift.warehouse.tables import Warehouse
from starlift.workspace import Scratch, load_time, side_by_side

log = logging.getLogger(__name__)

NULL_COUNTS = "null_counts"
LOAD_AUDIT = "load_audit"
RUN_AUDIT = "run_audit"
# Sales from files that are synced before being staged, because their dataset has lookups or keys.
UNSTAGED_SALES = "unstaged_sales"

OK, FAILED, PARTLY_FAILED = 0, 1, 2

_AUDIT_SCHEMA = (
    "file_path string, staging_table string, size_bytes bigint, modified_ns bigint, status string, "
    "outcome string, problem string, key_set int, rows_read bigint, rows_staged bigint, "
    "tickets bigint, synced boolean, facts_added bigint, sales_in string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)
_SALES_SCHEMA = (
    "file_path string, sales_in string, row_no bigint, cells map<string, string>"
)
_MAX_ERROR_LENGTH = 1000


class LoadStopped(Exception):
    """Raised on a stop request. Committed steps are kept, and the next run resumes the load."""


@dataclass(frozen=True)
class RunSummary:
    """The outcome of a run. Unreadable files and files without records count as failed."""

    files_loaded: int
    files_failed: int
    rows_staged: int
    exit_status: int
    duration_seconds: float


class _ReadError(Exception):
    """Wraps an exception raised while reading, such as a persistent storage failure."""


def run_load(
    spark: SparkSession,
    folder: str,
    warehouse_root: str,
    options: CleaningOptions = CleaningOptions(),
    targets: Targets = Targets(),
    *,
    prefix: str = STAGING_PREFIX,
    replace_archived: bool = False,
) -> int:
    """Load a drop folder into the warehouse at `warehouse_root`, and return the exit status.

    The status is `OK` if no file failed, `PARTLY_FAILED` if some failed and some loaded, and
    `FAILED` if all failed or the run aborted. `prefix` and `replace_archived` are passed to
    `DropFolder`.
    """
    try:
        drop_folder = DropFolder(
            spark, folder, prefix=prefix, replace_archived=replace_archived
        )
        warehouse = Warehouse(TableStore(spark, warehouse_root))
        return Load(drop_folder, warehouse, options, targets=targets).run().exit_status
    except Exception:
        log.exception("The load of %s into %s did not finish", folder, warehouse_root)
        return FAILED


class Load:
    """Loads a drop folder into a warehouse, whose store also holds the staging and audit tables.

    A failed file stays in the folder for the next run. If only its sync failed, that run does not
    stage it again.

    `should_stop` is polled before each sync and archive step. If it returns true, the load raises
    `LoadStopped`, which lets a scheduler reclaim the cluster without losing completed steps.
    """

    def __init__(
        self,
        folder: DropFolder,
        warehouse: Warehouse,
        options: CleaningOptions = CleaningOptions(),
        should_stop: Callable[[], bool] = lambda: False,
        *,
        targets: Targets = Targets(),
    ):
        self.folder = folder
        self.warehouse = warehouse
        self.store = warehouse.store
        self.spark = warehouse.spark
        self.staging = FileStaging(self.store)
        self.options = options
        self.should_stop = should_stop
        self.targets = targets

    def run(self) -> RunSummary:
        """Resume any unfinished loads, load the folder and append a summary to `RUN_AUDIT`."""
        started = time.monotonic()
        self.warehouse.check()
        try:
            resumed_journals = self.resume()
            current_journal = self.load(self.folder.listing())
        except Exception:
            self._record(RunSummary(0, 0, 0, FAILED, time.monotonic() - started))
            raise
        loaded, rows = (
            sum(
                journal.figure(metric)
                for journal in (*resumed_journals, current_journal)
            )
            for metric in ("loaded", "rows_staged")
        )
        # Files that failed in a resumed load stayed in the folder and were retried by this one.
        failed = current_journal.figure("failed")
        status = OK if not failed else PARTLY_FAILED if loaded else FAILED
        return self._record(
            RunSummary(loaded, failed, rows, status, time.monotonic() - started)
        )

    def audit(self) -> DataFrame:
        """Return one row per file per load attempt, with its `outcome` and `problem`."""
        if self.store.has_rows(LOAD_AUDIT):
            return self.store.read(LOAD_AUDIT)
        return empty_dataframe(self.spark, _AUDIT_SCHEMA)

    def resume(self) -> list[Journal]:
        """Complete any stopped or crashed loads and return their journals."""
        journals = Journal.unfinished(self.store)
        for journal in journals:
            self._sync(journal)
            with Scratch(self.spark) as scratch:
                pending = journal.unstaged(journal.listed())
                pending, stats = scratch.measure(
                    self.folder.unchanged(pending), files=count("*")
                )
                if stats["files"]:
                    self._isolating(journal, STAGING_FAILED, pending)
            self._close(journal)
        return journals

    def load(self, listing: DataFrame) -> Journal:
        """Load the listed files as if they were processed sequentially in `file_path` order."""
        journal = Journal.begin(self.store, listing)
        if journal.is_open:
            self._isolating(journal, STAGING_FAILED, journal.listed())
            self._close(journal)
        return journal

    def _isolating(
        self, journal: Journal, outcome: str, files: DataFrame, step_works: bool = False
    ) -> None:
        """Run the step whose failure status is `outcome`, bisecting `files` to isolate failures.

        If the step also raises on empty input, all files are marked as failed without bisecting.
        """
        is_sync = outcome == SYNC_FAILED
        step = partial(self._sync_files if is_sync else self._take, journal)
        if (error := _try_step(step, files)) is None:
            return
        with Scratch(self.spark) as scratch:
            pending = scratch.keep(
                journal.unsynced(files) if is_sync else journal.unstaged(files)
            )
            halves = split_into_ranges(pending, "file_path", 2)
            if len(halves) > 1 and (
                step_works or _try_step(step, pending.limit(0)) is None
            ):
                for half in halves:
                    self._isolating(journal, outcome, half, step_works=True)
                return
            if isinstance(error, _ReadError):
                outcome, error = READ_FAILED, error.__cause__
            failure = build_failure(
                outcome, f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
            )
            with self.store.transaction(journal.step_label()) as txn:
                journal.note(txn, pending.select("file_path", failure.alias("failure")))

    def _take(self, journal: Journal, files: DataFrame) -> None:
        """Read, clean, stage and sync a subset of the listed files."""
        with Scratch(self.spark) as scratch:
            try:
                intake = Intake(read_blocks(self.folder, files, into=scratch))
            except Exception as error:
                raise _ReadError from error
            cleaner = FileCleaner(intake, self.options)
            manifest = files.join(intake.unreadable_files(), "file_path", "left")
            plan = plan_staging(manifest, cleaner.layouts())
            is_postponed = col("postponed")
            needs_sync = col("sells")
            plan, stats = scratch.measure(
                plan_load(plan, self.staging, self.audit(), self.targets),
                postponed=count_if(is_postponed),
                unstaged_sales=count_if(is_postponed & needs_sync),
                entangled=count_if("entangled"),
            )
            stage = partial(self._stage, journal, cleaner)
            first_phase = plan.filter(~is_postponed | needs_sync)
            for batch in (
                split_by_dependencies(first_phase)
                if stats["entangled"]
                else [first_phase]
            ):
                unstaged_sales = (
                    batch.filter(is_postponed) if stats["unstaged_sales"] else None
                )
                stage(batch.filter(~is_postponed), intake, unstaged_sales)
                self._sync(journal)
            if stats["postponed"]:
                stage(plan.filter(is_postponed).withColumn("sells", lit(False)), intake)

    def _stage(
        self,
        journal: Journal,
        cleaner: FileCleaner,
        plan: DataFrame,
        intake: Intake,
        unstaged_sales: DataFrame | None = None,
    ) -> None:
        """Stage planned files in one commit, with their data quality reports and sales to sync."""
        label = journal.step_label()
        loaded_at = load_time(journal.started)
        files = plan.filter("stages")
        dimensions = {name: self.store.read(name) for name in DIMENSION_TABLES}
        with self.store.transaction(label) as txn:

            def stage_files() -> None:
                staged = self.staging.append(txn, cleaner, files, dimensions, loaded_at)
                skipped = plan.filter(~col("stages")).withColumn("rows_staged", lit(0))
                entries = staged.unionByName(skipped).withColumnRenamed(
                    "row_count", "rows_read"
                )
                if unstaged_sales is not None:
                    unstaged_entries = unstaged_sales.select(
                        "file_path", "sells", "failure"
                    )
                    entries = entries.unionByName(
                        unstaged_entries, allowMissingColumns=True
                    )
                sales_commit = when(col("sells"), coalesce("sales_in", lit(label)))
                journal.note(txn, entries.withColumn("sales_in", sales_commit))

            rejected = lookup_join(
                intake.rejected_lines(), files, ["file_path"], "left_semi"
            )
            tables = {REJECTED_LINES: rejected}
            if self.options.report_nulls:
                tables[NULL_COUNTS] = null_counts(files)
            if unstaged_sales is not None:
                layouts = unstaged_sales.select("file_path", "synced", "columns")
                tables[UNSTAGED_SALES] = cleaner.records(layouts, loaded_at)
            side_by_side(self.spark, stage_files, partial(txn.write_all, tables))

    def _sync(self, journal: Journal) -> None:
        self._stop_if_asked()
        with Scratch(self.spark) as scratch:
            pending, stats = scratch.measure(journal.unsynced(), files=count("*"))
            if stats["files"]:
                self._isolating(journal, SYNC_FAILED, pending)

    def _sync_files(self, journal: Journal, files: DataFrame) -> None:
        """Sync the committed sales rows of `files`, treating each file as one delivery."""
        commits = self.store.commits()
        sales = empty_dataframe(self.spark, _SALES_SCHEMA)
        for label in files.agg(collect_set("sales_in")).first()[0]:
            for write in commits[label]:
                if write.table in (STAGED_ROWS, UNSTAGED_SALES):
                    rows = self.store.scan(write).withColumn("sales_in", lit(label))
                    sales = sales.union(rows.filter("synced").select(sales.columns))
        feed = lookup_join(sales, files, files.columns, "left_semi").select(
            col("file_path").alias("source_file"),
            col("row_no").alias("line_no"),
            *(col("cells")[name].alias(name) for name in SALES_CELLS),
        )
        inserted_counts = sync_feed(
            self.warehouse,
            feed,
            deliveries=files.select(col("file_path").alias("source_file")),
            all_new=True,
            label=journal.step_label(),
            loaded_at=journal.started,
        )
        log.info(
            "The load of %s added %d facts", journal.started, inserted_counts[FACTS]
        )

    def _close(self, journal: Journal) -> None:
        """Write an audit row for every file and archive the successfully loaded ones."""
        self._stop_if_asked()
        stale = build_failure(
            READ_FAILED, "the file was changed or removed after it was listed"
        )
        is_unsynced = isnotnull("sales_in") & isnull("facts_added")
        failure = coalesce(
            "failure",
            when(isnull("rows_staged"), stale),
            when(is_unsynced, build_failure(SYNC_FAILED, "the sync was never reached")),
        )
        zero_fill_columns = (
            "key_set",
            "rows_read",
            "rows_staged",
            "tickets",
            "facts_added",
        )
        audit = journal.progress().withColumns(
            {
                "status": when(failure.isNull(), LOADED).otherwise("failed"),
                "outcome": coalesce(failure.outcome, lit(LOADED)),
                "problem": failure.problem,
                "synced": isnotnull("facts_added"),
                **{name: zeroifnull(name) for name in zero_fill_columns},
                "started_at": load_time(journal.started),
                "finished_at": load_time(),
            }
        )
        is_loaded = col("status") == LOADED
        metrics = {
            "loaded": count_if(is_loaded),
            "failed": count_if(~is_loaded),
            "rows_staged": F.sum("rows_staged"),
        }
        with journal.closing() as txn:
            write = txn.write(
                LOAD_AUDIT, audit.select(self.audit().columns), figures=metrics
            )
            self.folder.archive(self.store.scan(write).filter(is_loaded))

    def _stop_if_asked(self) -> None:
        if self.should_stop():
            raise LoadStopped(f"Stopped loading {self.folder.path}")

    def _record(self, summary: RunSummary) -> RunSummary:
        log.info("%s", summary)
        values = {"run_no": len(self.store.writes(RUN_AUDIT)) + 1, **asdict(summary)}
        column_types = {
            "run_no": "int",
            "exit_status": "int",
            "duration_seconds": "double",
        }
        summary_df = self.spark.range(1, numPartitions=1).select(
            *(
                lit(value).cast(column_types.get(name, "bigint")).alias(name)
                for name, value in values.items()
            ),
            load_time().alias("finished_at"),
        )
        self.store.append(**{RUN_AUDIT: summary_df})
        return summary


def _try_step(step: Callable[[DataFrame], None], files: DataFrame) -> Exception | None:
    try:
        step(files)
    except LoadStopped:
        raise
    except Exception as error:
        log.warning("A step of the load failed", exc_info=True)
        return error
    return None
