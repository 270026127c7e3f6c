"""Helpers to locate, filter and number corpus rows using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starlift.operators.joins import fits_broadcast, source_bytes, task_slots
from starlift.workspace import new_temp_path, materialize

# Spark's minimum file split size. Processing this much text takes a task several seconds.
_BYTES_PER_SCAN_TASK = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_BITMAP_WORDS = 1 << 18
_NUM_FILE_GROUPS = 1 << 16


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use every core. Return other inputs unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = source_bytes(df)
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < num_cores * _BYTES_PER_SCAN_TASK:
        return df.repartition(min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))
    return df


def ensure_parquet_path(docs: DataFrame) -> str:
    """Return the source path of a plain Parquet scan, or else a temporary path `docs` is written to."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        relation = plan.relation()
        root_paths = relation.location().rootPaths()
        has_default_options = relation.options().keySet().mkString() in ("", "path")
        if (
            root_paths.size() == 1
            and has_default_options
            and relation.partitionSchema().isEmpty()
        ):
            return root_paths.head().toString()
    path = new_temp_path(docs.sparkSession, "documents")
    docs.write.parquet(path)
    return path


def stored(docs: DataFrame) -> DataFrame:
    """Return `docs` as a plain Parquet scan, so that `locator` can identify each row."""
    return docs.sparkSession.read.schema(docs.schema).parquet(ensure_parquet_path(docs))


def locator(scan: DataFrame) -> Column:
    """Return each row's file path and row index in a Parquet scan, unique even for duplicate rows."""
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


def prune_files(scan: DataFrame, locators: DataFrame) -> DataFrame:
    """Prune a Parquet scan to approximately the files referenced by `locators`.

    File paths are hashed into a fixed number of buckets, which bounds the filter size regardless
    of the file count. Unreferenced files that share a bucket with a referenced one are also read.
    """

    def hash_to_bucket(path: Column) -> Column:
        return pmod(F.hash(path), _NUM_FILE_GROUPS)

    buckets = locators.agg(collect_set(hash_to_bucket(col("locator.file")))).first()[0]
    return scan.filter(
        hash_to_bucket(scan.metadataColumn("_metadata").file_path).isin(buckets)
    )


def dedup_sort_key(*tie_breakers: str) -> Column:
    """Build a key that sorts the row to keep first: `doc_id` (nulls last), tie-breakers, `locator`."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers, "locator")


def apply_dedup_decisions(scan: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of a Parquet scan whose `locator` has `kept` set to false in `decisions`."""
    dropped_locators = materialize(
        decisions.filter(~col("kept")).select("locator"), "dropped"
    )
    if fits_broadcast(dropped_locators):
        dropped_locators = broadcast(dropped_locators)
    nested_docs = scan.select(struct("*").alias("document"), locator(scan))
    return nested_docs.join(dropped_locators, "locator", "left_anti").select(
        "document.*"
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Drop most rows of `df` whose `join_key` is not in `keys_df`, without shuffling `df`.

    The keys are hashed into a fixed-size bitmap, which is broadcast. Callers must follow up with
    an exact join, as the false positive rate grows with the number of keys.
    """
    word_index = pmod(shiftright(xxhash64(join_key), 6), _BITMAP_WORDS)
    bit_index = pmod(xxhash64(join_key), 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], size: Column
) -> DataFrame:
    """Add `before`, the sum of `size` over the preceding rows in the same group.

    The first of `order_cols` must be a 64-bit hash. Its range is split into slices that are summed
    separately, so a large group is never processed by a single task. `df` is read twice.
    """
    slice_bits = task_slots(df.sparkSession).bit_length() + 1
    keys = {
        "_group": struct(*group_cols),
        "_slice": shiftright(order_cols[0], 64 - slice_bits),
    }
    sliced = df.withColumns(keys)
    slice_totals = sliced.groupBy(*keys).agg(F.sum(size).alias("_size"))
    group_window = Window.partitionBy("_group").orderBy("_slice")
    slice_offsets = slice_totals.select(
        *keys, (F.sum("_size").over(group_window) - col("_size")).alias("_start")
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_start") + F.sum(size).over(slice_window) - size
    return (
        sliced.join(slice_offsets, list(keys))
        .withColumn("before", prefix_sum)
        .drop(*keys, "_start")
    )
