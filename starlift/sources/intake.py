"""Ingest drop folder files with differing formats, dialects and headers in a single job.

Spark's CSV and JSON sources require one schema and one dialect per scan, and reject records rather
than files. This module distributes the file manifest instead: each task parses its files into
blocks of string records for Spark to process. Large CSV and JSON Lines files are divided into
splits that are read in parallel.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starlift.functions.headers import sanitize_column_names
from starlift.operators.joins import lookup_join
from starlift.sources.drop_folder import DropFolder
from starlift.sources.filesystem import StorageError, resolve_filesystem, open_file
from starlift.sources.store import Transaction
from starlift.sources.text_files import (
    FileSplit,
    outline_csv,
    outline_json,
    read_csv,
    read_json,
)
from starlift.sources.workbooks import read_workbook
from starlift.workspace import IntermediateTables, side_by_side

log = logging.getLogger(__name__)

# Strings treated as null in CSV files and workbooks.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

REJECTED_LINES = "rejected_lines"

SPLIT_BYTES = 16 * 1024 * 1024
_BYTES_PER_TASK = 4 * SPLIT_BYTES
_BYTES_PER_OPEN = 16 * 1024
_BLOCK_ROWS = 500

_TEXTS = pa.list_(pa.string())
_RANGE_FIELDS = {
    "file_path": pa.string(),
    "extension": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "problem": pa.string(),
}
_SPLIT_STATS_SCHEMA = pa.schema(
    _RANGE_FIELDS
    | {
        "lines": pa.int64(),
        "opens_quote": pa.bool_(),
        "stays_quoted": pa.bool_(),
        "keys": _TEXTS,
    }
)
_SPLITS_SCHEMA = pa.schema(
    _RANGE_FIELDS
    | {"first_line": pa.int64(), "starts_quoted": pa.bool_(), "keys": _TEXTS}
)
_BLOCKS_SCHEMA = pa.schema(
    _RANGE_FIELDS
    | {
        "block_no": pa.int32(),
        "half_read": pa.bool_(),
        "header": _TEXTS,
        "column_names": _TEXTS,
        "records": pa.list_(pa.struct({"row_no": pa.int64(), "cells": _TEXTS})),
    }
)


@dataclass(frozen=True)
class Intake:
    """Views over the output of `read_blocks`."""

    blocks: DataFrame

    def files(self) -> DataFrame:
        """Return one row per file: its `header` and sanitized `column_names`, or its `problem`."""
        return self.blocks.where("opens_file").select(
            "file_path", "header", "column_names", "problem"
        )

    def headers(self) -> DataFrame:
        """Return one row per header cell. `kept` flags a name's first occurrence in each file."""
        cells = arrays_zip("header", "column_names")
        name = col("cell.column_names")
        return (
            self.files()
            .select(
                "file_path",
                "column_names",
                posexplode(cells).alias("column_no", "cell"),
            )
            .select(
                "file_path",
                "column_no",
                col("cell.header").alias("raw_name"),
                name.alias("column_name"),
                (_column_index(name) == col("column_no")).alias("kept"),
            )
        )

    def records(self) -> DataFrame:
        """Return one row per record: `file_path`, `row_no` and `cells` sized to the header."""
        return self.blocks.select("file_path", inline("records"))

    def gather(self, columns: Sequence[str]) -> DataFrame:
        """Select `columns` into one DataFrame from every file that contains all of them."""
        positions = array(*(_column_index(lit(name)) for name in columns))
        return (
            self.blocks.where(F.size(_missing_columns(columns)) == 0)
            .select("file_path", "records", positions.alias("positions"))
            .select("file_path", "positions", inline("records"))
            .select(
                "file_path",
                *(
                    get("cells", col("positions")[index]).alias(name)
                    for index, name in enumerate(columns)
                ),
            )
        )

    def lacking(self, columns: Sequence[str]) -> DataFrame:
        """Return the readable files that `gather` excludes, with their `missing_columns`."""
        missing = _missing_columns(columns).alias("missing_columns")
        return (
            self.files()
            .select("file_path", missing)
            .where(F.size("missing_columns") > 0)
        )

    def unreadable_files(self) -> DataFrame:
        """Return the files that could not be parsed, with the error in `problem`."""
        return self.files().where(isnotnull("problem")).select("file_path", "problem")

    def rejected_lines(self) -> DataFrame:
        """Return records with more fields than the header, with all `cells` and a `reason`."""
        return self.blocks.select("file_path", inline("too_long"), "reason")

    def report_problems(self, txn: Transaction) -> None:
        """Append to the `unreadable_files` and `rejected_lines` tables."""
        files_write, lines_write = side_by_side(
            self.blocks.sparkSession,
            partial(txn.write, "unreadable_files", self.unreadable_files()),
            partial(txn.write, REJECTED_LINES, self.rejected_lines()),
        )
        if files_write.rows or lines_write.rows:
            log.warning(
                "%d unreadable files and %d over-long lines are listed in %s",
                files_write.rows,
                lines_write.rows,
                txn.store.root,
            )


def read_blocks(
    folder: DropFolder,
    manifest: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    *,
    into: IntermediateTables | None = None,
) -> DataFrame:
    """Parse the files in `manifest` into a materialized table of record blocks for `Intake`.

    Every file has one block flagged `opens_file`. A file with a parse error anywhere yields only
    that block, with `problem` set, regardless of its size and without affecting other files.
    Storage errors are not attributed to the file: they fail the task so that Spark retries it.
    """
    tables = into or IntermediateTables(folder.spark, "intake")
    size = col("size_bytes")
    total_cost, max_size = (
        manifest.agg(F.sum(size + _BYTES_PER_OPEN), F.max(size)).fillna(0).first()
    )
    num_tasks = max(
        math.ceil(total_cost / _BYTES_PER_TASK),
        folder.spark.sparkContext.defaultParallelism,
    )

    is_splittable = col("extension").isin("csv", "json") & (size > split_bytes)
    splits = manifest.where(~is_splittable).select(
        "file_path",
        "extension",
        lit(0).cast("bigint").alias("start"),
        size.alias("end"),
    )
    if max_size > split_bytes:
        large_file_splits = _plan_splits(
            folder, manifest.where(is_splittable), split_bytes, num_tasks
        )
        splits = splits.unionByName(large_file_splits, allowMissingColumns=True)

    blocks = _map_splits(splits, num_tasks, folder, _decode_split, _BLOCKS_SCHEMA)
    # Workbooks and JSON arrays are not splittable, so repartition to reduce downstream skew.
    if max_size * 16 > total_cost / num_tasks:
        blocks = blocks.repartition(num_tasks, "file_path", "start", "block_no")
    blocks, metrics = tables.measure(
        _normalize_records(blocks), half_read=count_if("half_read")
    )
    return (
        tables.keep(_collapse_failed_files(blocks, tables))
        if metrics["half_read"]
        else blocks
    )


def _collapse_failed_files(blocks: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Replace all of a file's blocks with a single error row if any of them has a `problem`."""
    failed_files = blocks.where(isnotnull("problem")).groupBy("file_path")
    failed_files = tables.keep(failed_files.agg(F.min("problem").alias("problem")))
    valid_blocks = lookup_join(
        blocks, failed_files.select("file_path"), ["file_path"], "left_anti"
    )
    return valid_blocks.unionByName(
        failed_files.withColumn("opens_file", lit(True)), allowMissingColumns=True
    )


def _plan_splits(
    folder: DropFolder, files: DataFrame, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Collect stats for all splits in parallel, then resolve their parsing context per file."""
    size = col("size_bytes")
    start_offsets = explode(sequence(lit(0).cast("bigint"), size - 1, lit(split_bytes)))
    byte_ranges = files.withColumn("start", start_offsets).select(
        "file_path",
        "extension",
        "start",
        least(col("start") + split_bytes, size).alias("end"),
    )
    split_stats = _map_splits(
        byte_ranges, num_tasks, folder, _scan_split, _SPLIT_STATS_SCHEMA
    )
    return split_stats.groupBy("file_path").applyInArrow(
        _resolve_split_context, from_arrow_schema(_SPLITS_SCHEMA)
    )


def _resolve_split_context(outlines: pa.Table) -> pa.Table:
    """Set each split's first line number, initial quote state and file-wide JSON keys."""
    splits = outlines.sort_by("start").to_pylist()
    keys = list(
        dict.fromkeys(chain.from_iterable(split["keys"] or [] for split in splits))
    )
    line_no, in_quotes = 1, False
    for split in splits:
        if split["problem"]:
            return pa.Table.from_pylist([split | {"start": 0}], _SPLITS_SCHEMA)
        split.update(first_line=line_no, starts_quoted=in_quotes, keys=keys)
        line_no += split["lines"]
        in_quotes = split["stays_quoted"] if in_quotes else split["opens_quote"]
    if in_quotes:
        splits = [splits[0] | {"problem": "OpenQuote: a quote is never closed"}]
    return pa.Table.from_pylist(splits, _SPLITS_SCHEMA)


SplitReader = Callable[[BinaryIO, str, FileSplit], Iterable[dict[str, Any]]]


def _map_splits(
    splits: DataFrame,
    num_tasks: int,
    folder: DropFolder,
    read: SplitReader,
    schema: pa.Schema,
) -> DataFrame:
    read_partition = partial(_read_splits, folder.path, read, schema)
    return splits.repartition(num_tasks, "file_path", "start").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _read_splits(
    folder: str, read: SplitReader, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)

    def read_split(row: dict[str, Any]) -> Iterator[dict[str, Any]]:
        split = FileSplit(
            **{
                name: row[name]
                for name in FileSplit._fields
                if row.get(name) is not None
            }
        )
        with open_file(filesystem, f"{root}/{row['file_path']}") as stream:
            yield from read(stream, row["extension"], split)

    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        partially_read = (
            row.get("first_line") is not None
        )  # The file's other splits may succeed.
        try:
            for result in [{}] if row.get("problem") else read_split(row):
                yield pa.RecordBatch.from_pylist([row | result], schema)
                partially_read = True
        except (MemoryError, StorageError):
            raise
        except (
            Exception
        ) as error:  # Parsers can raise almost any exception on a corrupt file.
            error_fields = {
                "problem": f"{type(error).__name__}: {error}",
                "half_read": partially_read,
            }
            yield pa.RecordBatch.from_pylist([row | error_fields], schema)


def _scan_split(
    stream: BinaryIO, extension: str, piece: FileSplit
) -> list[dict[str, Any]]:
    collect_stats = outline_csv if extension == "csv" else outline_json
    return [collect_stats(stream, piece)._asdict()]


def _decode_split(
    stream: BinaryIO, extension: str, piece: FileSplit
) -> Iterator[dict[str, Any]]:
    match extension:
        case "csv":
            header, records = read_csv(stream, piece)
        case "json":
            header, records = read_json(stream, piece)
        case "xlsx":
            header, records = read_workbook(stream)
        case _:
            raise ValueError(
                f".{extension} files cannot be read; save the file as .xlsx"
            )
    header_fields = {"header": header, "column_names": sanitize_column_names(header)}
    for block_no in count():
        block = list(islice(records, _BLOCK_ROWS))
        yield header_fields | {"block_no": block_no, "records": block}
        if len(block) < _BLOCK_ROWS:
            return


def _normalize_records(blocks: DataFrame) -> DataFrame:
    """Separate records with extra fields, pad short ones and replace `NULL_TOKENS` with null.

    Workbook cells cannot shift into other columns, so workbook rows with extra fields are also
    retained, truncated to the header width.
    """
    uses_null_tokens = col("extension") != "json"
    is_workbook = col("extension") == "xlsx"

    def has_extra_fields(record: Column) -> Column:
        return F.size(record["cells"]) > F.size("header")

    def normalize_record(record: Column) -> Column:
        def normalize_cell(_: Column, index: Column) -> Column:
            text = get(record["cells"], index)
            return when(
                ~(uses_null_tokens & array_contains(lit(list(NULL_TOKENS)), text)), text
            )

        return record.withField("cells", transform("header", normalize_cell))

    accepted_records = F.filter(
        "records", lambda record: is_workbook | ~has_extra_fields(record)
    )
    reason = when(is_workbook, "loaded without the cells that lie beyond the header")
    return blocks.select(
        "file_path",
        ((col("start") == 0) & (coalesce("block_no", lit(0)) == 0)).alias("opens_file"),
        "problem",
        "half_read",
        "header",
        "column_names",
        transform(accepted_records, normalize_record).alias("records"),
        F.filter("records", has_extra_fields).alias("too_long"),
        reason.otherwise("more fields than the header").alias("reason"),
    )


def _column_index(name: Column) -> Column:
    return (array_position("column_names", name) - 1).cast("int")


def _missing_columns(columns: Sequence[str]) -> Column:
    return array_except(lit(list(columns)), "column_names")
