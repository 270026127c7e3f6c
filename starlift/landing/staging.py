"""Staging for drop folder files with arbitrary schemas.

A drop folder may hold thousands of small datasets, and one Parquet table per dataset would mean
thousands of jobs and small files. The `stg_<dataset>` staging tables therefore share one physical
table, which stores cells in a map keyed by column name, and one column catalog. `FileStaging.table`
exposes each staging table with named, typed columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from starlift.functions.cells import moment, whole
from starlift.landing.cleaning import FileCleaner
from starlift.operators.incremental import filter_first_deliveries
from starlift.operators.inference import SPARK_TYPES
from starlift.operators.joins import fits_broadcast, lookup_join
from starlift.schemas import FEED_IDS
from starlift.sources.store import TableStore, Transaction, TableWrite
from starlift.warehouse.lookups import LOOKUPS
from starlift.warehouse.rules import REQUIRED_CELLS
from starlift.workspace import Scratch, side_by_side

STAGED_ROWS = "staged_rows"
STAGED_COLUMNS = "staged_columns"

# Dimension ids are looked up for datasets whose name contains this substring.
LOOKUP_DATASET = "fact_ventas_boletos"

# A file's incremental key is the first key set whose columns are all present; 0 means no key.
KEY_SETS = {
    1: tuple(FEED_IDS),
    2: ("titulo", "nombre_teatro", "numero_sala", "fecha", "tipo"),
    3: ("id_fecha", "fecha"),
}

_MAX_PUSHDOWN_NAMES = 1000
_LINEAGE_COLUMNS = ("file_path", "row_no", "etl_archivo_fuente", "etl_fecha_carga")
_ROW_COLUMNS = ("staging_table", "synced", "cells", *_LINEAGE_COLUMNS)


def plan_staging(manifest: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build the staging plan for the listed files. `columns` is null for a file without a layout.

    `added_ids` lists the ids to look up, `key_set` identifies the incremental key, and `synced`
    indicates whether the file should be synced to the warehouse.

    All datasets are staged together. Those with neither keys nor lookups have a null `pass_no`. In
    the others, a file starts a new pass only if its key set differs from the previous file's. File
    names within a dataset differ only by extension, so there are few passes.
    """
    names = col("columns.name")
    id_sources = {
        **{lookup.feed_id: lookup.name for lookup in LOOKUPS},
        "id_fecha": "fecha",
    }
    needs_ids = lower("dataset").contains(LOOKUP_DATASET)
    added_ids = [
        when(
            needs_ids & array_contains(names, source) & ~array_contains(names, name),
            name,
        )
        for name, source in id_sources.items()
    ]

    def has_columns(required: tuple[str, ...]) -> Column:
        missing = array_except(lit(list(required)), concat(names, "added_ids"))
        return isnotnull("columns") & (size(missing) == 0)

    key_sets = (
        when(has_columns(key), key_set_id) for key_set_id, key in KEY_SETS.items()
    )
    window = Window.partitionBy("staging_table", isnull("columns"))
    ordered_window = window.orderBy("file_path")
    needs_passes = bool_or((col("key_set") > 0) | (size("added_ids") > 0)).over(window)
    return (
        manifest.join(layouts, "file_path", "left")
        .withColumn("added_ids", array_compact(array(*added_ids)))
        .withColumn("key_set", coalesce(*key_sets, lit(0)))
        .withColumn("synced", has_columns(REQUIRED_CELLS))
        .withColumn(
            "new_key_set", col("key_set") != lag("key_set").over(ordered_window)
        )
        .withColumn(
            "pass_no", when(needs_passes, count_if("new_key_set").over(ordered_window))
        )
        .drop("new_key_set")
    )


class FileStaging:
    """The append-only staging tables of all datasets."""

    def __init__(self, store: TableStore):
        self.store = store

    def append(
        self,
        txn: Transaction,
        cleaner: FileCleaner,
        plan: DataFrame,
        dimensions: Mapping[str, DataFrame],
        loaded_at: Column,
    ) -> DataFrame:
        """Stage the files in a materialized `plan_staging` result and return it with `rows_staged`.

        A row is skipped if its key was already staged by an earlier file of the same dataset, in
        `file_path` order or in a previous load. Dimension members added at `loaded_at` are visible
        to a lookup only if they came from an earlier file.
        """
        files = plan.filter(isnotnull("columns"))
        get_records = partial(_get_cleaned_records, cleaner, loaded_at)
        last_pass, num_direct = files.agg(
            F.max("pass_no"), count_if(isnull("pass_no"))
        ).first()

        def stage_directly() -> list[TableWrite]:
            if last_pass is not None and not num_direct:
                return []
            return [_write(txn, get_records(files.filter(isnull("pass_no"))))]

        def stage_in_passes() -> list[TableWrite]:
            if last_pass is None:
                return []
            pass_files = files.filter(isnotnull("pass_no"))
            with Scratch(self.store.spark) as scratch:
                rows = _lookup_dimension_ids(
                    get_records(pass_files), dimensions, scratch
                )
                rows = scratch.keep(rows.withColumn("key", _key()))
                return self._write_new(txn, pass_files, rows, last_pass + 1)

        direct_writes, pass_writes, _ = side_by_side(
            self.store.spark,
            stage_directly,
            stage_in_passes,
            partial(txn.write, STAGED_COLUMNS, _build_column_catalog(files, loaded_at)),
        )
        counts = (
            self.store.scan(*direct_writes, *pass_writes).groupBy("file_path").count()
        )
        return plan.join(
            counts.toDF("file_path", "rows_staged"), "file_path", "left"
        ).fillna(0, ["row_count", "tickets", "rows_staged"])

    def with_unknown_columns(self, plan: DataFrame) -> DataFrame:
        """Add `unknown_columns`: each file's columns that are not in its dataset's first file."""
        columns = concat("columns.name", "added_ids")
        first_file_columns = min_by(
            columns, when(columns.isNotNull(), col("file_path"))
        )
        known = first_file_columns.over(Window.partitionBy("staging_table"))
        if self.store.has_rows(STAGED_COLUMNS):
            file_key = col("seen_at").dropFields("position").alias("file")
            initial_schemas = (
                self.store.read(STAGED_COLUMNS)
                .groupBy("staging_table", file_key)
                .agg(collect_list("column_name").alias("names"))
                .groupBy("staging_table")
                .agg(min_by("names", "file").alias("created_with"))
            )
            plan = plan.join(initial_schemas, "staging_table", "left")
            known = coalesce("created_with", known)
        unknown = array_except(columns, concat(known, lit(list(_LINEAGE_COLUMNS[2:]))))
        return plan.withColumn("unknown_columns", unknown).drop("created_with")

    def table(self, name: str) -> DataFrame:
        """Return staging table `name`, with the columns of all its files in order of appearance.

        Conflicting column types are widened to double or string so that no value is lost. Collects
        one row per column to the driver.
        """
        table_filter = col("staging_table") == name
        columns = (
            self.store.read(STAGED_COLUMNS)
            .filter(table_filter)
            .groupBy("column_name")
            .agg(
                collect_set("column_type").alias("types"),
                F.min("seen_at").alias("seen_at"),
            )
            .orderBy("seen_at")
            .collect()
        )
        if not columns:
            raise LookupError(f"There is no staging table {name}")
        cells = (
            col("cells")[column].cast(_get_widest_type(types)).alias(column)
            for column, types, _ in columns
            if column not in _LINEAGE_COLUMNS
        )
        return (
            self.store.read(STAGED_ROWS)
            .filter(table_filter)
            .select(*cells, *_LINEAGE_COLUMNS)
        )

    def _write_new(
        self, txn: Transaction, files: DataFrame, rows: DataFrame, num_passes: int
    ) -> list[TableWrite]:
        """Stage the rows whose key is new to their dataset, and those that have no key."""
        writes: list[TableWrite] = []
        has_key = col("key_set") > 0
        for pass_no in range(num_passes):
            in_pass = col("pass_no") == pass_no
            tables = (
                files.filter(in_pass & has_key)
                .select("staging_table", "key_set")
                .distinct()
            )
            staged = self._staged_keys(tables, writes)
            keyed = rows.filter(in_pass & has_key)
            new_rows = filter_first_deliveries(
                keyed, ["staging_table", "key"], "file_path", staged
            )
            writes.append(
                _write(txn, new_rows.unionByName(rows.filter(in_pass & ~has_key)))
            )
        return writes

    def _staged_keys(
        self, tables: DataFrame, pending_writes: list[TableWrite]
    ) -> DataFrame | None:
        """Return the rows already staged in `tables`, with a `key` based on each table's `key_set`.

        The catalog determines which tables exist. If there are few enough, their names are pushed
        down as a filter so that the Parquet scan skips all other datasets.
        """
        dfs = [self.store.scan(*pending_writes)] if pending_writes else []
        if self.store.has_rows(STAGED_ROWS):
            existing = (
                self.store.read(STAGED_COLUMNS).select("staging_table").distinct()
            )
            names = existing.join(tables, "staging_table", "left_semi").take(
                _MAX_PUSHDOWN_NAMES + 1
            )
            stored = self.store.read(STAGED_ROWS)
            if len(names) > _MAX_PUSHDOWN_NAMES:
                dfs.append(stored)
            elif names:
                dfs.append(
                    stored.filter(
                        col("staging_table").isin([name for (name,) in names])
                    )
                )
        if not dfs:
            return None
        staged = lookup_join(
            reduce(DataFrame.unionByName, dfs), tables, ["staging_table"], "inner"
        )
        return staged.withColumn("key", _key())


def _build_column_catalog(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Return one row per file and staged column, including the looked-up id columns."""
    names = posexplode(concat("columns.name", "added_ids")).alias(
        "position", "column_name"
    )
    return files.select("staging_table", "file_path", "columns.type", names).select(
        "staging_table",
        struct(loaded_at.alias("loaded_at"), "file_path", "position").alias("seen_at"),
        "column_name",
        coalesce(get("type", "position"), lit("integer")).alias("column_type"),
    )


def _get_cleaned_records(
    cleaner: FileCleaner, loaded_at: Column, files: DataFrame
) -> DataFrame:
    columns = [
        "file_path",
        "columns",
        "staging_table",
        "synced",
        "key_set",
        "added_ids",
        "pass_no",
    ]
    return cleaner.records(files.select(columns), loaded_at)


def _write(txn: Transaction, rows: DataFrame) -> TableWrite:
    # Sort so that readers can use Parquet statistics to skip other datasets.
    sorted_rows = rows.select(*_ROW_COLUMNS).sortWithinPartitions("staging_table")
    return txn.write(STAGED_ROWS, sorted_rows)


def _normalize_key_cell(name: str) -> Column:
    """Normalize a key cell for comparison, regardless of the type inferred for its file."""
    text = col("cells")[name]
    if name == "fecha":
        return moment(text)
    return whole(text) if name in (*FEED_IDS, "numero_sala") else text


def _key() -> Column:
    key_columns = dict.fromkeys(name for key in KEY_SETS.values() for name in key)

    def build_key_field(name: str) -> Column:
        key_set_ids = [
            key_set_id for key_set_id, key in KEY_SETS.items() if name in key
        ]
        return when(col("key_set").isin(key_set_ids), _normalize_key_cell(name)).alias(
            name
        )

    return struct(*map(build_key_field, key_columns))


def _lookup_dimension_ids(
    records: DataFrame, dimensions: Mapping[str, DataFrame], scratch: Scratch
) -> DataFrame:
    """Look up the dimension ids listed in each record's `added_ids` and add them to its `cells`.

    Files with and without a qualifier column share a single join, against the union of the
    qualified and unqualified lookup tables.
    """
    needs_ids = size("added_ids") > 0
    names = dict.fromkeys(
        name for lookup in LOOKUPS for name in lookup.columns(qualified=True)
    )
    keyed_records = records.filter(needs_ids).withColumns(
        {name: _normalize_key_cell(name) for name in names}
        | {f"has_{name}": map_contains_key("cells", name) for name in names}
    )
    join_specs = {}
    for lookup in LOOKUPS:
        ids, join_keys = lookup.oldest(dimensions, qualified=True), lookup.columns(
            qualified=True
        )
        if lookup.qualifier:
            join_keys.append(flag_col := f"has_{lookup.qualifier}")
            fallback = lookup.oldest(dimensions, qualified=False).withColumn(
                flag_col, lit(False)
            )
            ids = ids.withColumn(flag_col, lit(True)).unionByName(
                fallback, allowMissingColumns=True
            )
        join_specs[lookup] = ids, join_keys
    # Each salted join counts its keys first, so materialize to avoid cleaning the files again.
    if not all(fits_broadcast(ids) for ids, _ in join_specs.values()):
        keyed_records = scratch.keep(keyed_records)
    rows = keyed_records
    for lookup, (ids, join_keys) in join_specs.items():
        member = col(lookup.feed_id)
        is_same_load = member.added_at == col("etl_fecha_carga")
        not_yet_visible = is_same_load & (member.added_by >= col("file_path"))
        rows = lookup_join(rows, ids, join_keys, keys_from=keyed_records)
        rows = rows.withColumn(
            lookup.feed_id, when(not_yet_visible, None).otherwise(member.id)
        )
    # Cleaning already derives id_fecha wherever fecha holds a date, so here it can only be null.
    rows = rows.withColumn("id_fecha", lit(None).cast("bigint"))
    id_map = map_from_arrays(
        lit(list(FEED_IDS)), array(*FEED_IDS).cast("array<string>")
    )
    id_cells = map_filter(id_map, lambda name, _: array_contains("added_ids", name))
    resolved = rows.withColumn("cells", map_concat("cells", id_cells)).select(
        records.columns
    )
    return resolved.unionByName(records.filter(~needs_ids))


def _get_widest_type(column_types: list[str]) -> str:
    spark_types = {SPARK_TYPES[name] for name in column_types}
    if len(spark_types) == 1:
        return spark_types.pop()
    return "double" if spark_types == {"bigint", "double"} else "string"
