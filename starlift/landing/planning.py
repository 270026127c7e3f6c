"""Load planning: decide whether each file fails, when it is staged and whether it is synced."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from starlift.landing.journal import (
    READ_FAILED,
    STAGING_FAILED,
    SYNC_FAILED,
    build_failure,
)
from starlift.landing.staging import FileStaging
from starlift.sources.drop_folder import FILE_VERSION_KEY

_STAGING_JOIN_KEYS = [*FILE_VERSION_KEY, "staging_table"]


@dataclass(frozen=True)
class Targets:
    """Controls whether a load stops at staging, and which checks reject an entire file.

    With `fixed_columns`, a file is rejected if it has a column missing from its dataset's first
    file. A file with a title longer than `longest_title` is staged but not synced. By default
    staging allows schema evolution, and the warehouse rejects individual rows.
    """

    stage_only: bool = False
    fixed_columns: bool = False
    longest_title: int | None = None


def plan_load(
    plan: DataFrame, staging: FileStaging, audit: DataFrame, targets: Targets
) -> DataFrame:
    """Extend a `plan_staging` result with each file's `failure` and scheduling flags.

    `stages` and `sells` mark the files that need staging and syncing in this load. If `audit` shows
    a file as staged but not synced, its `sales_in` points to the earlier commit.

    For a dataset with lookups or incremental keys, staging is `postponed` until the sales are
    synced. This is not possible when the keys are used to deduplicate the sales themselves; files
    that need lookups in such a dataset are flagged as `entangled`.
    """
    reason = coalesce("problem", lit("the file has no records"))
    failure = when(isnull("columns"), build_failure(READ_FAILED, reason))
    if targets.fixed_columns:
        plan = staging.with_unknown_columns(plan)
        reason = concat(
            lit("staging has no column "), concat_ws(", ", "unknown_columns")
        )
        failure = failure.when(
            size("unknown_columns") > 0, build_failure(STAGING_FAILED, reason)
        )
    is_valid = failure.isNull()
    needs_sync = col("synced") & lit(not targets.stage_only)
    if (limit := targets.longest_title) is not None:
        title_failure = build_failure(
            SYNC_FAILED, f"a title has more than {limit} characters"
        )
        failure = failure.when(
            needs_sync & (col("longest_title") > limit), title_failure
        )

    has_keyed_sales = bool_or(col("synced") & (col("key_set") > 0))
    needs_ordering = has_keyed_sales.over(
        Window.partitionBy("staging_table", isnull("columns"))
    )
    needs_staging = is_valid & isnull("sales_in")
    return plan.join(
        _get_files_pending_sync(audit), _STAGING_JOIN_KEYS, "left"
    ).withColumns(
        {
            "failure": failure,
            "stages": needs_staging,
            "sells": is_valid & needs_sync,
            "postponed": needs_staging & isnotnull("pass_no") & ~needs_ordering,
            "entangled": needs_staging & (size("added_ids") > 0) & needs_ordering,
        }
    )


def split_by_dependencies(files: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of files, splitting before each `entangled` file that follows a sales file.

    This only affects datasets with id lookups, an incremental key and all required sales columns.
    """
    path = col("file_path")
    while True:
        sales_path = files.filter("sells").agg(F.min(path)).first()[0]
        boundary = (
            files.filter(col("entangled") & (path > sales_path))
            .agg(F.min(path))
            .first()[0]
        )
        if boundary is None:
            yield files
            return
        yield files.filter(path < boundary)
        files = files.filter(path >= boundary)


def _get_files_pending_sync(audit: DataFrame) -> DataFrame:
    latest = max_by(struct("outcome", "sales_in"), "started_at").alias("latest")
    latest_attempts = (
        audit.filter(isnotnull("sales_in")).groupBy(*_STAGING_JOIN_KEYS).agg(latest)
    )
    failed_syncs = latest_attempts.filter(col("latest.outcome") == SYNC_FAILED)
    return failed_syncs.select(*_STAGING_JOIN_KEYS, "latest.sales_in")
