"""Load the star schema from staging tables written by an earlier run."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    substring_index,
    zeroifnull,
)

from starlift.landing.staging import STAGED_ROWS
from starlift.reports.star import MONEY
from starlift.schemas import DIMENSION_TABLES, FACTS, FEEDS, SALES_CELLS
from starlift.sources.store import TableStore
from starlift.sources.tables import empty_dataframe
from starlift.warehouse.feeds import FeedStaging
from starlift.warehouse.rules import REQUIRED_CELLS
from starlift.warehouse.sync import DELIVERY_AUDIT, sync_folders
from starlift.warehouse.tables import Warehouse
from starlift.warehouse.validation import validate_sales
from starlift.workspace import Scratch

log = logging.getLogger(__name__)

STAGING_SYNCS = "staging_syncs"

_REPORT_SCHEMA = (
    "staging_table string, rows_staged bigint, synced boolean, facts_added bigint, "
    f"rows_present bigint, rows_rejected bigint, revenue_added {MONEY}, members_added bigint"
)


def sync_staging(
    warehouse: Warehouse, staging_store: TableStore, prefix: str = ""
) -> DataFrame:
    """Sync the staging tables whose names start with `prefix`, one batch per table in name order.

    This covers the tables for feeds and dropped files in `staging_store`, which is not modified.
    Rows added by an earlier table count as existing, and the load is a single commit. Rows that
    lack a required column are skipped with a warning. A fact's `source_file` is `<table>/<file>`.

    Returns a report with one row per table, which is also appended to `STAGING_SYNCS`. Its
    `rows_rejected` includes sales for unknown theaters, which a later sync loads if the theater
    exists by then.
    """
    source_dfs = list(_read_staged_rows(staging_store))
    if not source_dfs:
        return empty_dataframe(warehouse.spark, _REPORT_SCHEMA)
    staged_df = _union_by_name(source_dfs).filter(
        col("staging_table").startswith(prefix)
    )
    label = uuid4().hex
    with Scratch(warehouse.spark) as scratch:
        sync_folders(
            warehouse, scratch.keep(validate_sales(staged_df.filter("synced"))), label
        )
    with warehouse.store.transaction() as txn:
        metrics = {"skipped": count_if(~col("synced"))}
        write_result = txn.write(
            STAGING_SYNCS,
            _build_sync_report(warehouse.store, label, staged_df),
            figures=metrics,
        )
    if skipped_count := write_result.figures["skipped"]:
        log.warning(
            "Skipped %d staging tables that lack required columns", skipped_count
        )
    return warehouse.store.scan(write_result)


def _read_staged_rows(store: TableStore) -> Iterator[DataFrame]:
    """Yield each staging source conformed to the schema of the raw main feed."""

    def to_feed_schema(
        df: DataFrame, file_column: str, line_no: Column, synced: Column, columns: list
    ) -> DataFrame:
        return df.select(
            "staging_table",
            synced.alias("synced"),
            concat_ws("/", "staging_table", file_column).alias("source_file"),
            line_no.cast("bigint").alias("line_no"),
            *(
                column.cast("string").alias(name)
                for column, name in zip(columns, SALES_CELLS)
            ),
        )

    for feed in (FeedStaging(store, name) for name in FEEDS):
        if store.has_rows(feed.table):
            df = feed.tables()
            names = ("line_no", *SALES_CELLS)
            line_no, *columns = (
                col(name) if name in df.columns else lit(None) for name in names
            )
            has_required_columns = lit({*REQUIRED_CELLS} <= {*df.columns})
            yield to_feed_schema(
                df, "source_file", line_no, has_required_columns, columns
            )
    if store.has_rows(STAGED_ROWS):
        columns = [col("cells")[name] for name in SALES_CELLS]
        yield to_feed_schema(
            store.read(STAGED_ROWS), "file_path", col("row_no"), col("synced"), columns
        )


def _build_sync_report(
    store: TableStore, label: str, staged_df: DataFrame
) -> DataFrame:
    """Aggregate load metrics per staging table from the sync committed under `label`."""
    staging_table = substring_index("source_file", "/", 1).alias("staging_table")
    updated_dims = {write.table for write in store.commits()[label]} & {
        *DIMENSION_TABLES
    }
    metric_dfs = [
        staged_df.select("staging_table", "synced"),
        store.read(DELIVERY_AUDIT, label).withColumn("staging_table", staging_table),
        store.read(FACTS, label).select(staging_table, "revenue"),
        *(
            store.read(name, label).select(staging_table, lit(1).alias("members"))
            for name in updated_dims
        ),
        empty_dataframe(store.spark, "members int"),
    ]

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    return (
        _union_by_name(metric_dfs)
        .groupBy("staging_table")
        .agg(
            count("synced").alias("rows_staged"),
            F.max("synced").alias("synced"),
            sum_or_zero("rows_loaded").alias("facts_added"),
            sum_or_zero("rows_present").alias("rows_present"),
            sum_or_zero(col("rows_rejected") + col("rows_waiting")).alias(
                "rows_rejected"
            ),
            sum_or_zero("revenue").cast(MONEY).alias("revenue_added"),
            sum_or_zero("members").alias("members_added"),
        )
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
