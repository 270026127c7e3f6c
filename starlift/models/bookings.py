"""Title recommendations for theaters, using collaborative filtering.

A title's appeal at a theater is the ratio of tickets sold to tickets expected at the theater's
average occupancy. It is modeled as the title's chain-wide popularity plus the dot product of two
latent factor vectors, which alternating least squares (ALS) fits to the residuals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starlift.functions.ratios import clamp, ratio
from starlift.operators.joins import lookup_join
from starlift.reports.star import Star, total_of
from starlift.workspace import Scratch, side_by_side

SUGGESTIONS_SCHEMA = "theater_id bigint, choice_no int, title string, appeal double, expected_occupancy_pct double"

# Smoothing prior: appeal is shrunk as if this many extra tickets had sold exactly as expected.
_PRIOR_TICKETS = 500.0
_NUM_FACTORS = 4
# Spark's ALS has no convergence check. From about ten iterations on, its lineage causes a stack
# overflow unless the session has a checkpoint directory.
_ALS_PARAMS = {"rank": _NUM_FACTORS, "regParam": 0.03, "maxIter": 5, "seed": 1}


@dataclass(frozen=True)
class LatentFactors:
    """Materialized `theaters` and `titles` tables with their fitted baselines and factors."""

    theaters: DataFrame
    titles: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame, scratch: Scratch) -> LatentFactors:
        """Fit on materialized `aggregate_title_runs` output. Readable while `scratch` is open."""
        avg_occupancy = ratio(F.sum("tickets"), F.sum("capacity")).alias(
            "usual_occupancy"
        )
        theaters = scratch.keep(runs.groupBy("theater_id").agg(avg_occupancy))
        runs = lookup_join(runs, theaters, ["theater_id"])
        actual = col("tickets")
        expected = col("capacity") * col("usual_occupancy")
        popularity = (F.sum(actual) + _PRIOR_TICKETS) / (
            F.sum(expected) + _PRIOR_TICKETS
        )
        is_current = F.max("recent").alias("current")
        titles = scratch.keep(
            runs.groupBy("title").agg(popularity.alias("popularity"), is_current)
        )
        residual = (actual - expected * col("popularity")) / (expected + _PRIOR_TICKETS)
        ratings = scratch.keep(
            lookup_join(runs, titles, ["title"])
            .select(F.hash("theater_id"), F.hash("title"), residual)
            .toDF("user", "item", "rating")
        )
        n_blocks = runs.sparkSession.sparkContext.defaultParallelism
        model = ALS(numUserBlocks=n_blocks, numItemBlocks=n_blocks, **_ALS_PARAMS).fit(
            ratings
        )

        def with_factors(
            df: DataFrame, key: str, factors: DataFrame, output_col: str
        ) -> DataFrame:
            joined_df = df.join(factors, F.hash(key) == factors.id)
            return scratch.keep(
                joined_df.select(*df.columns, factors.features.alias(output_col))
            )

        return cls(
            *side_by_side(
                runs.sparkSession,
                lambda: with_factors(
                    theaters, "theater_id", model.userFactors, "taste"
                ),
                lambda: with_factors(titles, "title", model.itemFactors, "flavor"),
            )
        )


def aggregate_title_runs(star: Star, lookback_days: int = 56) -> DataFrame:
    """Sum tickets and capacity per theater and title, flagging runs within `lookback_days`."""
    return (
        star.totals(["theater_id", "title", "show_date"], ["tickets", "capacity"])
        .withColumn("recent", datediff(star.last_day(), "show_date") < lookback_days)
        .groupBy("theater_id", "title")
        .agg(total_of("tickets"), total_of("capacity"), F.max("recent").alias("recent"))
    )


def suggest_titles(
    runs: DataFrame, scratch: Scratch, top_n: int = 5, n_candidates: int = 50
) -> DataFrame:
    """Recommend to each theater the `top_n` current titles that it has never shown.

    `runs` is the materialized output of `aggregate_title_runs`. To avoid a cross join of theaters
    and titles, theaters are bucketed by the signs of their latent factors into at most 16
    audiences, each of which ranks the current titles by its centroid. A theater takes the first
    `n_candidates` titles of its audience that it has not shown and reranks them by its own factors.
    """
    model = LatentFactors.fit(runs, scratch)
    current_titles = model.titles.filter("current")
    already_shown = lookup_join(
        runs, current_titles.select("title"), ["title"], "left_semi"
    )
    factors = [col("taste")[i] for i in range(_NUM_FACTORS)]
    audience_id = sum(
        when(factor > 0, 1 << i).otherwise(0) for i, factor in enumerate(factors)
    )
    theaters, metrics = scratch.measure(
        model.theaters.withColumn("audience", audience_id)
        .join(already_shown.groupBy("theater_id").count(), "theater_id", "left")
        .withColumn(
            "depth", (zeroifnull("count") + max(n_candidates, top_n)).cast("int")
        ),
        deepest=F.max("depth"),
    )

    centroids = theaters.groupBy("audience").agg(
        array(*map(avg, factors)).alias("taste")
    )
    centroids = centroids.agg(collect_list(struct("audience", "taste"))).scalar()

    # Filtering on the rank lets Spark apply the per-group limit before the shuffle.
    candidates = (
        current_titles.withColumn("centers", centroids)
        .select(*current_titles.columns, inline("centers"))
        .withColumn("place", _rank_by_appeal("audience"))
        .filter(col("place") <= metrics["deepest"])
        .drop("taste")
    )
    expected_occupancy = clamp(col("usual_occupancy") * _predict_appeal() * 100, 0, 100)
    return (
        theaters.withColumn("place", explode(sequence(lit(1), "depth")))
        .join(candidates, ["audience", "place"])
        .join(already_shown, ["theater_id", "title"], "left_anti")
        .withColumn("choice_no", _rank_by_appeal("theater_id"))
        .filter(col("choice_no") <= top_n)
        .withColumns(
            {"appeal": _predict_appeal(), "expected_occupancy_pct": expected_occupancy}
        )
        .select("theater_id", "choice_no", "title", "appeal", "expected_occupancy_pct")
    )


def compute_holdout_errors(
    runs: DataFrame, scratch: Scratch, holdout_every: int = 10
) -> DataFrame:
    """Hold out one in `holdout_every` theater-title pairs and evaluate their predicted occupancy.

    Returns the pair count and the RMSE of the model (`taste_error`) and of the popularity baseline
    (`popularity_error`).
    """
    is_holdout = pmod(xxhash64("theater_id", "title"), holdout_every) == 0
    model = LatentFactors.fit(runs.filter(~is_holdout), scratch)
    holdout_df = lookup_join(
        runs.filter(is_holdout), model.theaters, ["theater_id"], "inner"
    )

    def rmse(appeal: Column) -> Column:
        residual = col("usual_occupancy") * appeal - ratio(
            col("tickets"), col("capacity")
        )
        return sqrt(avg(residual * residual))

    return lookup_join(holdout_df, model.titles, ["title"], "inner").agg(
        count("*").alias("pairs"),
        rmse(_predict_appeal()).alias("taste_error"),
        rmse(col("popularity")).alias("popularity_error"),
    )


def _predict_appeal() -> Column:
    theater_factors = col("taste")
    title_factors = col("flavor")
    return sum(
        (theater_factors[i] * title_factors[i] for i in range(_NUM_FACTORS)),
        col("popularity"),
    )


def _rank_by_appeal(partition_col: str) -> Column:
    return row_number().over(
        Window.partitionBy(partition_col).orderBy(_predict_appeal().desc(), "title")
    )
