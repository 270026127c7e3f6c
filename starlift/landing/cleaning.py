"""Clean a batch of files with different layouts.

A single aggregation infers each file's layout: its columns, their types and the applicable rules.
Layouts are joined to the record blocks, and each record becomes a map of column name to cleaned
value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starlift.functions.cells import parse_category, date_key, moment
from starlift.functions.ratios import percent
from starlift.functions.text import cleaned
from starlift.operators.cleaning import drop_repeated_rows, with_lineage
from starlift.operators.inference import normalize_for_type, infer_types
from starlift.operators.joins import lookup_join
from starlift.schemas import ROOM_TYPE_IDS
from starlift.sources.intake import Intake
from starlift.warehouse.rules import RULES


@dataclass(frozen=True)
class CleaningOptions:
    """Flags for the optional cleaning steps.

    If duplicate columns are kept, each occurrence after the first is suffixed with its position.
    """

    normalize_headers: bool = True
    drop_repeated_columns: bool = True
    drop_empty_rows: bool = False
    drop_repeated_rows: bool = False
    report_nulls: bool = True


class FileCleaner:
    """Cleans the records of an `Intake`. Materialize `layouts`, then pass them to `records`."""

    def __init__(self, intake: Intake, options: CleaningOptions = CleaningOptions()):
        blocks = intake.blocks.select(
            "file_path", _resolve_column_names(options).alias("names"), "records"
        )
        if options.drop_empty_rows:
            non_empty_records = F.filter(
                "records", lambda record: exists(record["cells"], isnotnull)
            )
            blocks = blocks.withColumn("records", non_empty_records)
        if options.drop_repeated_rows:
            records = blocks.select("file_path", "names", inline("records"))
            blocks = drop_repeated_rows(
                records, ["file_path", "names", "cells"], "row_no"
            ).select(
                "file_path", "names", array(struct("row_no", "cells")).alias("records")
            )
        self._blocks = blocks

    def column_types(self) -> DataFrame:
        """Return the `infer_types` result for each retained column of each file with records."""
        return self._typed_columns().filter(isnotnull("column_no"))

    def layouts(self) -> DataFrame:
        """Infer the layout of each file that has records.

        Returns `row_count`, the sum of valid `tickets`, `longest_title` and the cleaned `columns`.

        Applies the warehouse rules: `tipo` is parsed as a room type, `ingreso_total` is dropped
        because revenue is computed, and a missing `id_fecha` is derived if `fecha` contains dates.
        """
        name = col("column_name")
        inferred_type = col("inferred_type")
        rule = when(col("verbatim"), "verbatim").otherwise("plain")
        column_spec = when(
            name == "tipo",
            _build_column_spec(name, "room_type", lit("string"), "room_type_cells"),
        ).when(
            name != "ingreso_total",
            _build_column_spec(name, rule, inferred_type, "converted_cells"),
        )
        has_dates = inferred_type.isin("timestamp", "string") & (col("date_cells") > 0)
        date_key_spec = _build_column_spec(
            lit("id_fecha"), "date_key", lit("integer"), "date_cells"
        )
        is_title = (name == RULES["title"].cell) & (inferred_type == "string")
        source_specs = sort_array(collect_list(column_spec))
        derived_specs = collect_list(when((name == "fecha") & has_dates, date_key_spec))
        return (
            self._typed_columns()
            .groupBy("file_path")
            .agg(
                F.max("row_count").alias("row_count"),
                coalesce(F.sum("tickets"), lit(0)).alias("tickets"),
                F.max(when(is_title, col("longest_cell"))).alias("longest_title"),
                when(bool_or(name == "id_fecha"), source_specs)
                .otherwise(concat(source_specs, derived_specs))
                .alias("columns"),
            )
        )

    def records(self, layouts: DataFrame, loaded_at: Column) -> DataFrame:
        """Return cleaned records for the files in `layouts`, with lineage and extra layout columns.

        `cells` maps each column name to its text after `normalize_for_type`, and `types` lists the
        column types.
        """

        def clean_cell(column_spec: Column) -> Column:
            raw_text = get("cells", column_spec["position"])
            return when(column_spec["rule"] == "verbatim", raw_text).otherwise(
                cleaned(raw_text)
            )

        def apply_rule(column_spec: Column, text: Column) -> Column:
            value = normalize_for_type(text, column_spec["read_as"])
            # Date keys come only from date and string columns, where normalization keeps the day.
            return (
                when(column_spec["rule"] == "verbatim", text)
                .when(column_spec["rule"] == "plain", value)
                .when(
                    column_spec["rule"] == "room_type",
                    parse_category(value, ROOM_TYPE_IDS),
                )
                .otherwise(date_key(moment(text)).cast("string"))
            )

        values = zip_with("columns", transform("columns", clean_cell), apply_rule)
        cells = map_from_arrays("columns.name", values)
        blocks = lookup_join(
            self._blocks.drop("names"), layouts, ["file_path"], "inner"
        )
        joined_records = blocks.select(*layouts.columns, inline("records"))
        typed_records = joined_records.withColumns(
            {"cells": cells, "types": col("columns.type")}
        ).drop("columns")
        return with_lineage(typed_records, "file_path", loaded_at)

    def _typed_columns(self) -> DataFrame:
        """Infer column types. A file whose records have no cells gets one null-`column_no` row."""
        exploded_cells = posexplode_outer(arrays_zip("names", "cells")).alias(
            "column_no", "cell"
        )
        records = self._blocks.select("file_path", "names", inline("records"))
        cells = records.select("file_path", exploded_cells).select(
            "file_path",
            "column_no",
            col("cell.names").alias("column_name"),
            col("cell.cells").alias("raw_text"),
        )
        name = col("column_name")
        text = col("text")
        tickets_rule = RULES["tickets"]
        is_room_type = (name == "tipo") & parse_category(
            text, ROOM_TYPE_IDS
        ).isNotNull()
        sum_exprs = {
            "room_type_cells": is_room_type.cast("int"),
            "tickets": when(
                name == tickets_rule.cell,
                tickets_rule.accepted(tickets_rule.read("text")),
            ),
        }
        retained_cells = cells.filter(name.isNotNull() | isnull("column_no"))
        return infer_types(retained_cells, ["file_path", "column_no"], sum_exprs)


def null_counts(layouts: DataFrame) -> DataFrame:
    """Return `null_count` and `null_pct` for each column with nulls in each cleaned file."""
    null_count = col("row_count") - col("filled")
    return (
        layouts.select("file_path", "row_count", inline("columns"))
        .filter(null_count > 0)
        .select(
            "file_path",
            col("name").alias("column_name"),
            null_count.alias("null_count"),
            percent(null_count, col("row_count")).alias("null_pct"),
        )
    )


def explode_typed_cells(records: DataFrame) -> DataFrame:
    """Explode `FileCleaner.records` into one row per cell, with one value column per data type."""

    def cast_if_type(sql_type: str, *column_types: str) -> Column:
        return when(col("type").isin(*column_types), col("text").cast(sql_type))

    return (
        records.select(
            "file_path",
            map_keys("cells").alias("column_name"),
            col("types").alias("type"),
            map_values("cells").alias("text"),
        )
        .select("file_path", inline(arrays_zip("column_name", "type", "text")))
        .select(
            "file_path",
            "column_name",
            cast_if_type("bigint", "integer", "flag").alias("long_value"),
            cast_if_type("double", "double").alias("double_value"),
            cast_if_type("timestamp_ntz", "timestamp").alias("time_value"),
            cast_if_type("string", "string").alias("text_value"),
        )
    )


def _build_column_spec(
    name: Column, rule: Column | str, column_type: Column, non_null_count_col: str
) -> Column:
    """Build a column spec: apply `rule` to the cells at `position`, normalized as `read_as`."""
    return struct(
        col("column_no").alias("position"),
        name.alias("name"),
        col("inferred_type").alias("read_as"),
        lit(rule).alias("rule"),
        column_type.alias("type"),
        col(non_null_count_col).alias("filled"),
    )


def _resolve_column_names(options: CleaningOptions) -> Column:
    """Return a file's column names, with null for each column to drop."""
    names = col("column_names" if options.normalize_headers else "header")

    def deduplicate_name(name: Column, position: Column) -> Column:
        duplicate_name = (
            None if options.drop_repeated_columns else concat_ws("__", name, position)
        )
        return when(array_position(names, name) == position + 1, name).otherwise(
            duplicate_name
        )

    return transform(names, deduplicate_name)
