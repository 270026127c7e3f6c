"""Incremental load filtering: keep only rows whose key has not been delivered before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starlift.operators.joins import lookup_join, prefilter_history


def filter_first_deliveries(
    df: DataFrame,
    key_cols: Sequence[str],
    delivery_col: str = "source_file",
    known: DataFrame | None = None,
    *,
    allow_partial: bool = False,
) -> DataFrame:
    """Return rows whose key is in neither `known` nor an earlier delivery (lower `delivery_col`).

    Equivalent to loading deliveries sequentially, each skipping the keys already stored. Duplicates
    within a delivery are kept, and key comparison is null-safe. Keys are pre-aggregated before the
    shuffle and only conflicting keys are joined back, so a hot key never overloads one task.

    With `allow_partial`, `known` must also contain `delivery_col` and only excludes rows from later
    deliveries, so a delivery yields the same rows whether it is loaded at once or in parts.
    """
    keys_df = df.select(*key_cols, delivery_col, lit(False).alias("_known"))
    if known is not None:
        known_cols = [*key_cols, delivery_col] if allow_partial else key_cols
        known_keys_df = prefilter_history(known, df, key_cols).select(
            *known_cols, lit(not allow_partial).alias("_known")
        )
        keys_df = keys_df.unionByName(known_keys_df, allowMissingColumns=True)
    first_delivery = col("_first")
    last_delivery = col("_last")
    is_known = col("_known")
    # `min` on strings forces a sort aggregate. Grouping by a hash first avoids comparing full keys.
    conflicts_df = (
        keys_df.groupBy(F.hash(*key_cols).alias("_hash"), *key_cols)
        .agg(
            F.min(delivery_col).alias("_first"),
            F.max(delivery_col).alias("_last"),
            F.max("_known").alias("_known"),
        )
        .filter(
            (first_delivery < last_delivery) | (is_known & first_delivery.isNotNull())
        )
        .drop("_hash", "_last")
    )
    return (
        lookup_join(df, conflicts_df, key_cols)
        .filter(
            first_delivery.isNull()
            | (~is_known & (col(delivery_col) == first_delivery))
        )
        .drop("_first", "_known")
    )


def count_filtered_rows(
    input_df: DataFrame, output_df: DataFrame, group_col: str = "source_file"
) -> DataFrame:
    """Count a filter step's `rows_in`, `rows_out` and `rows_removed`, grouped by `group_col`."""
    tagged_df = input_df.select(group_col, lit(False).alias("kept")).unionByName(
        output_df.select(group_col, lit(True).alias("kept"))
    )
    return (
        tagged_df.groupBy(group_col)
        .agg(
            count_if(~col("kept")).alias("rows_in"), count_if("kept").alias("rows_out")
        )
        .withColumn("rows_removed", col("rows_in") - col("rows_out"))
    )
