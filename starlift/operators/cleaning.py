"""Cleaning transformations for a DataFrame. Chain them with `DataFrame.transform`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from starlift.functions.headers import sanitize_column_names
from starlift.functions.text import cleaned, dataset_of
from starlift.operators.inference import (
    SPARK_TYPES,
    normalize_for_type,
    infer_types,
    unpivot_cells,
)

_NUM_BUCKETS = 4096
_ROWS_PER_TASK = 100_000


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Sanitize all column names. Follow with `drop_repeated_columns`, as names may collide."""
    return rows.toDF(*sanitize_column_names(rows.columns))


def drop_repeated_columns(rows: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = rows.columns
    positional_df = rows.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.select(
        *(col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names))
    )


def drop_empty_rows(rows: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Drop rows where every column in `cells` is null. Unlike `dropna`, treats NaN as a value."""
    return rows.filter(greatest(lit(False), *(isnotnull(name) for name in cells)))


def drop_repeated_rows(
    rows: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the row with the lowest `order_col`.

    Adds `copies`, the row count per key. Rows are first counted by hash bucket so that each task
    aggregates a bounded number of rows, regardless of input and file size. Only buckets skewed by
    duplicates are pre-aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key_cols, order_col)]

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(
                F.min(order_col).alias(order_col),
                count(lit(1)).alias("copies"),
                *(min_by(name, order_col).alias(name) for name in value_cols),
            )
            .select(*rows.columns, "copies")
        )

    bucket = pmod(xxhash64(*key_cols), _NUM_BUCKETS)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        total_rows // _ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _NUM_BUCKETS + _ROWS_PER_TASK
    ]
    if not skewed_buckets:
        return deduplicate(rows.repartition(num_partitions, *key_cols))
    unskewed_df = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *key_cols
    )
    return deduplicate(unskewed_df).union(
        deduplicate(rows.filter(bucket.isin(skewed_buckets)))
    )


def clean_strings(rows: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Apply `cleaned` to the string columns listed in `cells`."""
    return rows.withColumns({name: cleaned(name) for name in cells})


def apply_inferred_types(rows: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Clean the string columns listed in `cells` and cast each to its inferred type.

    Runs one aggregation and collects one row per column to the driver.
    """
    types_df = infer_types(unpivot_cells(rows, [], cells), []).select(
        "column_name", "inferred_type"
    )
    return clean_strings(rows, cells).withColumns(
        {
            name: normalize_for_type(col(name), lit(inferred_type)).cast(
                SPARK_TYPES[inferred_type]
            )
            for name, inferred_type in types_df.collect()
        }
    )


def with_lineage(rows: DataFrame, path: str, loaded_at: Column) -> DataFrame:
    """Add the source dataset, derived from the file path in column `path`, and the load time."""
    return rows.withColumns(
        {"etl_archivo_fuente": dataset_of(path), "etl_fecha_carga": loaded_at}
    )


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows through a no-op step that blocks predicate pushdown.

    Spark otherwise rewrites a filter on a parsed column in terms of the raw text, which repeats
    the cleaning and parsing for every reference to the column.
    """
    return rows.select(inline(array(struct("*"))))
