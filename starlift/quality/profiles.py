"""Data profiling for raw feeds before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from starlift.functions.sketches import estimate_distinct_count, distinct_sketch
from starlift.functions.text import cleaned, dataset_of, folded
from starlift.operators.cleaning import with_pushdown_barrier
from starlift.operators.inference import unpivot_cells


def with_cleaning_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean `columns` and add a `changes` array recording the values modified in each row."""
    with_cleaned = feed.withColumns(
        {f"_{column}": cleaned(column) for column in columns}
    )
    changes = (
        when(
            ~col(column).eqNullSafe(col(f"_{column}")),
            struct(
                lit(column).alias("column_name"),
                col(column).alias("raw_text"),
                col(f"_{column}").alias("clean_text"),
            ),
        )
        for column in columns
    )
    return with_cleaned.select(
        *(
            col(f"_{name}" if name in columns else name).alias(name)
            for name in feed.columns
        ),
        array_compact(array(*changes)).alias("changes"),
    )


def profile_cells(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null count, max length and approximate distinct counts per dataset and column.

    Sketches are built map-side, so only one row of sketches per dataset and task is shuffled.
    """
    dataset = dataset_of("source_file").alias("dataset")
    cleaned_feed = with_pushdown_barrier(
        feed.select(dataset, *(cleaned(column).alias(column) for column in columns))
    )

    def profile_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("filled_cells"),
            F.max(length(column)).alias("max_length"),
            estimate_distinct_count(distinct_sketch(col(column))).alias(
                "approx_distinct"
            ),
            estimate_distinct_count(distinct_sketch(folded(column))).alias(
                "approx_folded"
            ),
        )

    profiles = cleaned_feed.groupBy("dataset").agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return profiles.select("dataset", inline("profiles"))


def find_frequent_values(
    feed: DataFrame, columns: Sequence[str], min_pct: float = 1.0
) -> DataFrame:
    """Return normalized values that make up at least `min_pct` percent of a column's non-null rows.

    Aggregating raw values first leaves few to clean and normalize, which is cheaper than
    normalizing every row for a sketch. The counts are therefore exact.
    """
    raw_counts = (
        unpivot_cells(feed, [], columns).groupBy("column_name", "raw_text").count()
    )
    normalized = raw_counts.withColumn("text", cleaned("raw_text")).select(
        "column_name", folded("text").alias("value_key"), "count"
    )
    counts = (
        with_pushdown_barrier(normalized)
        .dropna()
        .groupBy("column_name", "value_key")
        .agg(F.sum("count").alias("approx_rows"))
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("approx_rows").alias("filled_cells")
    )
    return (
        counts.join(broadcast(column_totals), "column_name")
        .filter(col("approx_rows") * 100 >= col("filled_cells") * min_pct)
        .select("column_name", "value_key", "filled_cells", "approx_rows")
    )
