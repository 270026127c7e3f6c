"""Monthly ticket sales forecasts per city.

A forecast is the product of the chain's recent level, a seasonal factor and the city's share of
chain sales, which has its own trend. A blockbuster affects all cities at once, so shares are much
more stable than ticket counts. Every component is a weighted mean, and all cities are fitted in a
single aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lit,
    map_from_entries,
    month,
    months_between,
    sequence,
    struct,
    try_element_at,
)

from starlift.functions.ratios import ratio

# An observation's weight halves after this many months.
_HALF_LIFE_MONTHS = 12

# Ridge penalty that shrinks a city's share trend toward zero, in showings times months squared.
_TREND_PRIOR = 100_000

# A city's forecast is scaled by the fraction of these trailing months in which it had sales.
_RECENT_MONTHS = 3


def forecast_demand(
    monthly_df: DataFrame, start_month: date, months: int = 6
) -> DataFrame:
    """Forecast `months` months from `start_month`, fitting only on earlier rows of `monthly_df`.

    `monthly_df` holds `showings` and `tickets` per `city` and `month_start`. Each output row also
    has the actual tickets and, as a baseline, the tickets from the same month of the prior year.
    """
    month_offset = months_between("month_start", lit(start_month))
    history = monthly_df.withColumn("ahead", month_offset).filter(col("ahead") < 0)
    projected_share = col("share") + col("trend") * (col("ahead") - col("center"))
    horizon_df = (
        _fit_city_shares(history)
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("month_start", add_months(lit(start_month), col("ahead")))
        .withColumn("chain", _aggregate_chain_demand(history).scalar())
    )
    seasonal_rate = try_element_at("chain.seasons", month("month_start"))
    chain_tickets = (
        col("chain.showings_per_day")
        * _days_in_month()
        * coalesce(seasonal_rate, "chain.any_season")
    )
    month_next_year = add_months("month_start", 12).alias("month_start")
    join_keys = ["city", "month_start"]
    return (
        horizon_df.join(monthly_df.select(*join_keys, "tickets"), join_keys, "left")
        .join(
            monthly_df.select(
                "city", month_next_year, col("tickets").alias("last_year")
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            coalesce("tickets", lit(0)).alias("tickets"),
            coalesce("last_year", lit(0)).alias("baseline_tickets"),
            greatest(chain_tickets * projected_share * col("open"), lit(0.0)).alias(
                "forecast_tickets"
            ),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of its baseline."""
    return forecast.agg(
        *(
            F.sum(F.abs(col(f"{prefix}_tickets") - col("tickets"))).alias(
                f"{prefix}_error"
            )
            for prefix in ("forecast", "baseline")
        )
    )


def _aggregate_chain_demand(history: DataFrame) -> DataFrame:
    """Return one struct of recent showings per day and tickets per showing by calendar month."""
    by_month = history.groupBy("month_start", "ahead").agg(
        F.sum("showings").alias("showings"), F.sum("tickets").alias("tickets")
    )
    by_calendar_month = by_month.groupBy(month("month_start").alias("month")).agg(
        ratio(F.sum("tickets"), F.sum("showings")).alias("per_showing"),
        F.sum(_recency_weight() * col("showings")).alias("showings"),
        F.sum(_recency_weight() * _days_in_month()).alias("days"),
    )
    return by_calendar_month.agg(
        struct(
            ratio(F.sum("showings"), F.sum("days")).alias("showings_per_day"),
            map_from_entries(collect_list(struct("month", "per_showing"))).alias(
                "seasons"
            ),
            avg("per_showing").alias("any_season"),
        )
    )


def _fit_city_shares(history: DataFrame) -> DataFrame:
    """Fit a ridge regression of each city's share of chain ticket sales against time."""
    ticket_share = ratio(
        col("tickets"), F.sum("tickets").over(Window.partitionBy("month_start"))
    )
    weight = col("weight")
    time = col("ahead")
    share = col("share")

    def weighted_mean(value: Column) -> Column:
        return ratio(F.sum(weight * value), F.sum(weight))

    covariance = weighted_mean(time * share) - weighted_mean(time) * weighted_mean(
        share
    )
    variance = weighted_mean(time * time) - weighted_mean(time) * weighted_mean(time)
    # Do not weight each month by its own showings, or busy months would inflate the share.
    effective_showings = F.sum(weight) * avg("showings")
    trend = ratio(
        covariance * effective_showings, variance * effective_showings + _TREND_PRIOR
    )
    return (
        history.withColumns({"share": ticket_share, "weight": _recency_weight()})
        .groupBy("city")
        .agg(
            weighted_mean(time).alias("center"),
            trend.alias("trend"),
            (count_if(time >= -_RECENT_MONTHS) / _RECENT_MONTHS).alias("open"),
            weighted_mean(share).alias("share"),
        )
    )


def _recency_weight() -> Column:
    return F.pow(lit(2.0), col("ahead") / _HALF_LIFE_MONTHS)


def _days_in_month() -> Column:
    return dayofmonth(last_day("month_start"))
