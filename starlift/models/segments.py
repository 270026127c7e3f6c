"""Clustering of theaters by weekly occupancy pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from starlift.functions.ratios import percent
from starlift.reports.star import Star

WEEKDAY_COLUMNS = [
    f"{day}_pct" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
]

_MAX_KMEANS_RUNS = 20


def compute_weekly_patterns(star: Star) -> DataFrame:
    """Compute each theater's occupancy by weekday, using its overall occupancy for missing days."""

    def occupancy(condition: Column) -> Column:
        tickets, capacity = (
            F.sum(when(condition, col(name))) for name in ("tickets", "capacity")
        )
        return percent(tickets, capacity)

    weekday_exprs = (
        coalesce(
            occupancy(col("weekday_no") == weekday_no), occupancy(lit(True))
        ).alias(name)
        for weekday_no, name in enumerate(WEEKDAY_COLUMNS)
    )
    totals = star.totals(["theater_id", "weekday_no"], ["tickets", "capacity"])
    return totals.groupBy("theater_id").agg(*weekday_exprs)


def with_segments(patterns: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a 1-based k-means `segment_no` to the materialized output of `compute_weekly_patterns`.

    Segments are never empty, so `n_segments` is capped at the number of distinct patterns.
    """
    k = min(n_segments, patterns.select(WEEKDAY_COLUMNS).distinct().count())
    if k < 2:
        return patterns.withColumn("segment_no", lit(1))
    features_df = VectorAssembler(
        inputCols=WEEKDAY_COLUMNS, outputCol="features"
    ).transform(patterns)
    segment_no = (col("prediction") + 1).alias("segment_no")
    for seed in range(1, _MAX_KMEANS_RUNS + 1):
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=0).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df).select(*patterns.columns, segment_no)
    raise ArithmeticError(
        f"k-means left a segment empty in each of {_MAX_KMEANS_RUNS} starts"
    )


def compute_segment_profiles(theaters: DataFrame) -> DataFrame:
    """Compute each segment's theater count and mean occupancy by weekday."""
    mean_exprs = (avg(name).alias(name) for name in WEEKDAY_COLUMNS)
    return theaters.groupBy("segment_no").agg(count("*").alias("theaters"), *mean_exprs)
