"""Split a DataFrame into contiguous ranges of a column."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, xxhash64

_CUT_POINT_CANDIDATES = 1000


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int = 3
) -> list[DataFrame]:
    """Split `df` into at most `num_ranges` contiguous ranges of the non-null column `order_col`.

    Rows with equal values stay in the same range. Boundaries come from a bounded sample of the
    values, which affects only how balanced the ranges are.
    """
    value = col(order_col)
    sample_df = df.select(order_col).distinct().orderBy(xxhash64(value))
    # Collect as strings so timestamps round-trip regardless of the Python and Spark time zones.
    sorted_strings = sort_array(collect_list(value)).cast("array<string>")
    values = sample_df.limit(_CUT_POINT_CANDIDATES).agg(sorted_strings).first()[0]
    boundary_indices = sorted(
        {len(values) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    boundaries = [
        lit(values[index]).cast(df.schema[order_col].dataType)
        for index in boundary_indices
    ]
    range_dfs = []
    for lower, upper in pairwise([None, *boundaries, None]):
        range_df = df if lower is None else df.filter(value >= lower)
        range_dfs.append(range_df if upper is None else range_df.filter(value < upper))
    return range_dfs
