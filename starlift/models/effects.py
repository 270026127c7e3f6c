"""Estimation of title and theater effects on ticket sales by iterative proportional fitting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, exp, lit, log

from starlift.functions.ratios import ratio
from starlift.operators.joins import lookup_join
from starlift.reports.star import Star
from starlift.workspace import Scratch

_ANDERSON_HISTORY_SIZE = 10


def fit_title_theater_effects(
    star: Star, scratch: Scratch, tolerance: float = 5e-6, max_iterations: int = 1000
) -> DataFrame:
    """Fit `tickets ≈ capacity * title_factor * theater_factor` for each title and theater.

    Expected ticket totals match the actual totals for every title, and to within the relative
    `tolerance` for every theater. The capacity-weighted mean of `theater_factor` is 1, so a
    theater at 1.1 sells 10% more tickets than its title mix explains. The result is readable
    while `scratch` is open.
    """
    sales = star.over(star.facts.filter(col("tickets") >= 1)).selecting(
        seats=col("seats") >= 1
    )
    pair_totals = scratch.keep(
        sales.totals(["title", "theater_id"], ["tickets", "capacity"])
    )
    mixer = _AndersonMixer()
    factors = pair_totals.select("theater_id").distinct().withColumns(mixer.start())
    for _ in range(max_iterations):
        current_factors = factors.select("theater_id", "theater_factor")
        fitted_df = _fit_title_factors(
            lookup_join(pair_totals, current_factors, ["theater_id"])
        )
        residuals = fitted_df.groupBy("theater_id").agg(
            log(F.sum("tickets") / F.sum("expected_tickets")).alias("misfit"),
            F.sum("capacity").alias("capacity"),
        )
        theaters, metrics = scratch.measure(
            lookup_join(residuals, factors, ["theater_id"]).withColumns(
                mixer.remembered()
            ),
            error=F.max(F.abs("misfit")),
            mean=ratio(
                F.sum(col("theater_factor") * col("capacity")), F.sum("capacity")
            ),
            overlaps=mixer.overlaps(),
        )
        if metrics["error"] is None or metrics["error"] <= tolerance:
            return fitted_df.withColumns(
                {
                    "title_factor": col("title_factor") * metrics["mean"],
                    "theater_factor": col("theater_factor") / metrics["mean"],
                }
            )
        factors = theaters.withColumn(
            "theater_factor", mixer.mixed(metrics["overlaps"])
        )
        factors = factors.drop("misfit", "capacity")
    raise ArithmeticError(f"The factors did not settle within {max_iterations} passes")


def _fit_title_factors(pair_totals: DataFrame) -> DataFrame:
    """Solve for the title factors exactly, holding the theater factors fixed."""
    # Each window partition has one row per theater, regardless of the title's number of showings.
    title_window = Window.partitionBy("title")
    exposure = col("capacity") * col("theater_factor")
    return pair_totals.withColumn(
        "title_factor",
        F.sum("tickets").over(title_window) / F.sum(exposure).over(title_window),
    ).select(
        "title",
        "theater_id",
        "tickets",
        "capacity",
        "title_factor",
        "theater_factor",
        (exposure * col("title_factor")).alias("expected_tickets"),
    )


class _AndersonMixer:
    """Anderson acceleration: combines recent updates with weights that minimize the residual.

    Unaccelerated fitting needs hundreds of iterations when theaters share few titles. The history
    is stored in the theater rows; the driver collects only residual dot products, at most 10 per
    iteration.
    """

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))

    def start(self) -> dict[str, Column]:
        empty_array = array().cast("array<double>")
        return {
            "theater_factor": lit(1.0),
            "misfits": empty_array,
            "corrected": empty_array,
        }

    def remembered(self) -> dict[str, Column]:
        residual = col("misfit")
        latest = {"misfits": residual, "corrected": log("theater_factor") + residual}
        return {
            name: array_prepend(F.slice(name, 1, len(self._products)), value)
            for name, value in latest.items()
        }

    def overlaps(self) -> Column:
        weighted_residual = col("capacity") * col("misfit")
        lags = range(len(self._products) + 1)
        return array(*(F.sum(weighted_residual * col("misfits")[lag]) for lag in lags))

    def mixed(self, dot_products: list[float]) -> Column:
        gram = np.pad(self._products, (1, 0))
        gram[0, :] = gram[:, 0] = dot_products
        if gram[0, 0] > 4 * gram.diagonal().min():
            gram = gram[
                :1, :1
            ]  # The residual grew, so restart with an unaccelerated step.
        ridge = 1e-10 * np.diag(gram.diagonal())
        raw_weights = np.linalg.solve(gram + ridge, np.ones(len(gram)))
        self._products = gram[
            : _ANDERSON_HISTORY_SIZE - 1, : _ANDERSON_HISTORY_SIZE - 1
        ]
        weights = (raw_weights / raw_weights.sum()).tolist()
        return exp(
            sum(col("corrected")[lag] * weight for lag, weight in enumerate(weights))
        )
