"""Landing zone jobs. Each first restores the `landing_files` snapshot to a real drop folder."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, lower

from starlift.landing.cleaning import (
    CleaningOptions,
    FileCleaner,
    null_counts,
    explode_typed_cells,
)
from starlift.landing.load import NULL_COUNTS, RUN_AUDIT, Load, LoadStopped, run_load
from starlift.landing.staging import STAGED_ROWS, FileStaging, plan_staging
from starlift.reports.star import total_of
from starlift.schemas import DIMENSION_TABLES, FACTS
from starlift.sources.drop_folder import DropFolder
from starlift.sources.intake import Intake, read_blocks
from starlift.sources.store import TableStore
from starlift.sources.tables import read_feed, read_tables
from starlift.warehouse.rules import REQUIRED_CELLS
from starlift.warehouse.tables import Warehouse
from starlift.workspace import new_temp_path, load_time, materialize, side_by_side


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a load would ingest, with their dataset and staging table."""
    return _restore_drop_folder(spark, data_dir).manifest().drop("modified_ns")


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all CSV files, regardless of delimiter and header."""
    return _read_format(spark, data_dir, "csv").drop("row_no")


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all JSON files, each either an array of objects or JSON Lines."""
    return _read_format(spark, data_dir, "json").drop("row_no")


def ingest_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows from the first sheet of every workbook."""
    return _read_format(spark, data_dir, "xlsx")


def ingest_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the sales records of all files into one table, across formats and header variants."""
    intake = _read_all(spark, data_dir)
    with TableStore.fresh(spark, "intake-report").transaction() as txn:
        side_by_side(
            spark,
            partial(intake.report_problems, txn),
            partial(txn.write, "other_layouts", intake.lacking(REQUIRED_CELLS)),
        )
    return intake.gather(REQUIRED_CELLS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's headers with their sanitized column names."""
    return _read_all(spark, data_dir).headers()


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of every column in every file, with the supporting counts."""
    types_df = FileCleaner(_read_all(spark, data_dir)).column_types()
    return types_df.select(
        "file_path",
        "column_name",
        "row_count",
        "number_cells",
        "date_cells",
        "inferred_type",
    )


def clean_table(
    spark: SparkSession, data_dir: str, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Clean and cast all files, write them with lineage and a null report, and return every cell."""
    cleaner = FileCleaner(_read_all(spark, data_dir), options)
    layouts_df = materialize(cleaner.layouts(), "layouts")
    report_tables = (
        {NULL_COUNTS: null_counts(layouts_df)} if options.report_nulls else {}
    )
    store = TableStore.fresh(spark, "cleaned-files")
    store.append(
        cleaned_records=cleaner.records(layouts_df, load_time()), **report_tables
    )
    return explode_typed_cells(store.read("cleaned_records"))


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all files, and report each file's deduplication key and number of new rows."""
    folder = _restore_drop_folder(spark, data_dir)
    manifest_df = folder.manifest()
    cleaner = FileCleaner(_read(folder, manifest_df))
    plan_df = materialize(plan_staging(manifest_df, cleaner.layouts()), "staging-plan")
    dimensions = read_tables(spark, data_dir, DIMENSION_TABLES)
    store = TableStore.fresh(spark, "staging")
    with store.transaction() as txn:
        files_df = FileStaging(store).append(
            txn, cleaner, plan_df, dimensions, load_time()
        )
    return files_df.filter(isnotnull("columns")).select(
        "file_path",
        "staging_table",
        "key_set",
        col("row_count").alias("rows_offered"),
        "rows_staged",
    )


def landing_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder into the stored warehouse, and return each file's audit record."""
    folder, store = _prepare_folder_and_warehouse(spark, data_dir)
    load = Load(folder, Warehouse(store))
    load.run()
    return load.audit().select(
        "file_path", "status", "rows_read", "rows_staged", "synced", "facts_added"
    )


def landing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of three scheduled runs: full folder, remaining files, empty folder."""
    folder, store = _prepare_folder_and_warehouse(spark, data_dir)
    empty_folder = DropFolder(spark, new_temp_path(spark, "drop")).create()
    for input_folder in (folder, folder, empty_folder):
        run_load(spark, input_folder.path, store.root)
    return store.read(RUN_AUDIT).drop("finished_at")


def landing_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop a load after staging, start a new one and count each table's rows."""
    folder, store = _prepare_folder_and_warehouse(spark, data_dir)
    with suppress(LoadStopped):
        Load(
            folder, Warehouse(store), should_stop=lambda: store.has_rows(STAGED_ROWS)
        ).run()
    warehouse = Warehouse(TableStore(spark, store.root))
    Load(DropFolder(spark, folder.path), warehouse).run()

    staged_df = (
        store.read(STAGED_ROWS) if store.has_rows(STAGED_ROWS) else spark.range(0)
    )
    counts_df = _summarize_table(FACTS, warehouse.table(FACTS), "tickets", "revenue")
    for name, df in {"staging": staged_df, **warehouse.tables()}.items():
        if name != FACTS:
            counts_df = counts_df.unionByName(
                _summarize_table(name, df), allowMissingColumns=True
            )
    return counts_df


def _summarize_table(name: str, df: DataFrame, *sum_cols: str) -> DataFrame:
    return df.agg(
        lit(name).alias("table_name"),
        count(lit(1)).alias("row_count"),
        *map(total_of, sum_cols),
    )


def _restore_drop_folder(
    spark: SparkSession, data_dir: str, suffix: str = ""
) -> DropFolder:
    folder = DropFolder(spark, new_temp_path(spark, "drop"))
    files_df = read_feed(spark, data_dir, "landing_files")
    folder.fill(files_df.filter(lower("file_path").endswith(suffix)))
    return folder


def _prepare_folder_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DropFolder, TableStore]:
    warehouse = Warehouse.adopt(TableStore.fresh(spark, "warehouse"), data_dir)
    return _restore_drop_folder(spark, data_dir), warehouse.store


def _read(folder: DropFolder, manifest_df: DataFrame) -> Intake:
    return Intake(read_blocks(folder, manifest_df))


def _read_all(spark: SparkSession, data_dir: str) -> Intake:
    folder = _restore_drop_folder(spark, data_dir)
    return _read(folder, folder.manifest())


def _read_format(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    folder = _restore_drop_folder(spark, data_dir, f".{extension}")
    intake = _read(folder, folder.manifest())
    with TableStore.fresh(spark, "intake-report").transaction() as txn:
        intake.report_problems(txn)
    return intake.records()
