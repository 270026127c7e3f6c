"""Ranking and top-member selection for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, struct, when

from starlift.operators.joins import fits_broadcast, lookup_join


def with_dense_rank(
    df: DataFrame, partition_cols: Sequence[str], total_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the descending dense rank of the non-negative integer `total_col`.

    A window over all rows would sort an entire group in one task, so it is used only for small
    inputs. Otherwise only the distinct totals are ranked and joined back. Non-negative integers
    that sum to T have at most sqrt(2T) distinct values, regardless of group size.
    """
    rank = dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(desc(total_col))
    )
    if fits_broadcast(df):
        return df.withColumn(rank_col, rank)
    ranks_df = (
        df.select(*partition_cols, total_col).distinct().withColumn(rank_col, rank)
    )
    return lookup_join(df, ranks_df, [*partition_cols, total_col])


def top_member_by_total(
    member_col: str, total_col: str, condition: Column | None = None
) -> Column:
    """Return an aggregate for the member with the largest total. Ties go to the smallest member."""
    sort_key = struct(-col(total_col), member_col)
    return F.min(sort_key if condition is None else when(condition, sort_key))[
        member_col
    ]
