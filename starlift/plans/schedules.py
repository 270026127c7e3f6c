"""Jobs that replay `landing_drops` into a drop folder and run a load after each month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from starlift.landing.journal import LOADED
from starlift.landing.load import LOAD_AUDIT, Load
from starlift.landing.planning import Targets
from starlift.operators.joins import lookup_join
from starlift.sources.drop_folder import EXTENSIONS, DropFolder
from starlift.sources.store import TableStore
from starlift.sources.tables import empty_dataframe, read_feed
from starlift.streaming.loads import FolderStream
from starlift.warehouse.tables import Warehouse
from starlift.workspace import new_temp_path, materialize

# Emulate the constraints of a relational database with the star schema's column sizes.
STRICT_DATABASE = Targets(fixed_columns=True, longest_title=100)

_COUNTS = ("rows_read", "rows_staged", "facts_added")
_ATTEMPTS_SCHEMA = (
    "run_month date, exit_status int, file_path string, status string, outcome string, "
    "rows_read bigint, rows_staged bigint, facts_added bigint"
)


def watched_folder_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder where senders reuse file names and report the status of each file drop.

    A file replaced before any load is `overwritten`. `kept_in` is the file's current location.
    """

    def run_folder_stream(load: Load) -> None:
        job = FolderStream(load)
        job.catch_up(job.arrivals())

    drops, attempts = _load_monthly(spark, data_dir, run_folder_stream, Targets())
    outcomes = drops.join(
        attempts.select("drop_id", "status", *_COUNTS), "drop_id", "left"
    )
    sort_key = struct("dropped_at", "drop_id")
    is_loaded = col("status") == LOADED
    latest = outcomes.groupBy("file_path").agg(
        F.max(sort_key).alias("last"),
        F.max(when(is_loaded, sort_key)).alias("last_loaded"),
    )
    location = when(sort_key == col("last_loaded"), "archive").when(
        sort_key == col("last"), "folder"
    )
    return lookup_join(outcomes, latest, ["file_path"], keys_from=drops).select(
        "drop_id",
        "file_path",
        coalesce("status", lit("overwritten")).alias("status"),
        *(zeroifnull(name).alias(name) for name in _COUNTS),
        location.alias("kept_in"),
    )


def load_fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scheduled loads against targets that reject some files and list every load attempt."""
    _, attempts = _load_monthly(
        spark, data_dir, lambda load: load.run().exit_status, STRICT_DATABASE
    )
    return attempts.select(
        "run_month",
        "drop_id",
        "file_path",
        "outcome",
        "rows_staged",
        "facts_added",
        "exit_status",
    )


def _load_monthly(
    spark: SparkSession,
    data_dir: str,
    run_load: Callable[[Load], int | None],
    targets: Targets,
) -> tuple[DataFrame, DataFrame]:
    """Call `run_load` for each month and return the eligible drops and audit rows with drop ids.

    Each run starts from persisted state only.
    """
    root = Warehouse.adopt(TableStore.fresh(spark, "warehouse"), data_dir).store.root
    folder = DropFolder(spark, new_temp_path(spark, "drop"), replace_archived=True)
    files = read_feed(spark, data_dir, "landing_drops")
    is_eligible = col("file_path").rlike(rf"(?i)\A[^/]*\.({'|'.join(EXTENSIONS)})\z")
    drops = files.filter(is_eligible).drop("file_bytes")
    # When a file name is reused within a month, the load only sees the latest drop.
    latest_drops = drops.groupBy(
        "file_path", trunc("dropped_at", "month").alias("month")
    ).agg(max_by("drop_id", struct("dropped_at", "drop_id")).alias("drop_id"))
    next_drop_month = lead("month").over(
        Window.partitionBy("file_path").orderBy("month")
    )
    latest_drops = materialize(
        latest_drops.withColumn("replaced", next_drop_month), "drops"
    )

    attempts = empty_dataframe(spark, _ATTEMPTS_SCHEMA)
    for month in sorted(latest_drops.agg(collect_set("month")).first()[0]):
        month_drops = latest_drops.filter(col("month") == month)
        month_files = files.filter(trunc("dropped_at", "month") == month)
        folder.fill(lookup_join(month_files, month_drops, ["drop_id"], "left_semi"))
        store = TableStore(spark, root)
        audit_offset = len(store.writes(LOAD_AUDIT))
        exit_status = run_load(Load(folder, Warehouse(store), targets=targets))
        run_metadata = {
            "run_month": lit(month),
            "exit_status": lit(exit_status).cast("int"),
        }
        audit = store.scan(*store.writes(LOAD_AUDIT)[audit_offset:]).withColumns(
            run_metadata
        )
        attempts = attempts.unionByName(audit.select(attempts.columns))

    month = col("run_month")
    is_current = (col("month") <= month) & (
        isnull("replaced") | (month < col("replaced"))
    )
    return drops, attempts.join(latest_drops, "file_path").filter(is_current)
