"""Sketch-based estimates of measures that would need a sort or large shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_union_agg,
    lit,
    percentile_approx,
)

from starlift.functions.ratios import percent
from starlift.functions.sketches import estimate_distinct_count, distinct_sketch
from starlift.reports.star import Star

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def estimate_occupancy_quantiles(
    star: Star, by: Sequence[str], percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate per-showing occupancy percentiles, returned as columns such as `p50`."""
    occupancy = percent(col("tickets").cast("bigint"), col("seats").cast("bigint"))
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        star.showings(*by, "seats")
        .select(*by, occupancy.alias("occupancy"))
        .groupBy(*by)
        .agg(
            count(lit(1)).alias("showings"),
            percentile_approx("occupancy", probabilities, _RANK_ACCURACY).alias(
                "values"
            ),
        )
        .withColumns({f"p{pct}": col("values")[i] for i, pct in enumerate(percentiles)})
        .drop("values")
    )


def estimate_distinct_titles(star: Star, by: Sequence[str]) -> DataFrame:
    """Count showings and estimate distinct titles per month, per year and overall (`all`).

    HyperLogLog sketches are built once, at monthly grain, and merged for the longer periods.
    """
    monthly_sketches = (
        star.showings(*by, "month_start", "title")
        .groupBy(*by, "month_start")
        .agg(
            count(lit(1)).alias("showings"),
            distinct_sketch(col("title")).alias("titles"),
        )
    )
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy(*by, "period_name")
        .agg(
            F.sum("showings").alias("showings"),
            estimate_distinct_count(hll_union_agg("titles")).alias("approx_titles"),
        )
    )
