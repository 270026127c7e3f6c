"""Jobs that train models on the stored star schema and the main feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlift.models import (
    attendance,
    bookings,
    duplicates,
    effects,
    forecast,
    prices,
    segments,
)
from starlift.reports.star import Star
from starlift.schemas import FACTS
from starlift.sources.store import TableStore
from starlift.sources.tables import empty_dataframe, read_feed, read_table
from starlift.workspace import Scratch

# Models are trained on showings before this date and evaluated on the rest.
HOLDOUT_FROM = date(2022, 1, 1)


def film_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write groups of near-duplicate films, and return them with their combined ticket totals."""
    store = TableStore.fresh(spark, "film-groups")
    with Scratch(spark) as scratch:
        films_df = read_table(spark, data_dir, "dim_film")
        store.replace(film_groups=duplicates.group_duplicate_films(films_df, scratch))
    facts_df = read_table(spark, data_dir, FACTS)
    return duplicates.with_group_totals(store.read("film_groups"), facts_df)


def film_theater_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-title and per-theater effects to compare theaters that show different films."""
    store = TableStore.fresh(spark, "effects")
    with Scratch(spark) as scratch:
        store.replace(
            effects=effects.fit_title_theater_effects(
                Star.read(spark, data_dir), scratch
            )
        )
    return store.read("effects")


def predict_showing_tickets(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict ticket sales for each held-out showing, alongside actual sales and a baseline."""
    store = TableStore.fresh(spark, "ticket-model")
    return attendance.predict_tickets(Star.read(spark, data_dir), holdout_from, store)


def predict_occupancy_goal(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return each held-out showing's probability of meeting the occupancy goal, and the outcome."""
    store = TableStore.fresh(spark, "goal-model")
    return attendance.predict_goal(Star.read(spark, data_dir), holdout_from, store)


def forecast_city_demand(
    spark: SparkSession, data_dir: str, first_month: date = HOLDOUT_FROM
) -> DataFrame:
    """Write and return a six-month forecast of monthly ticket sales per city."""
    monthly_df = Star.read(spark, data_dir).totals(
        ["city", "month_start"], ["showings", "tickets"]
    )
    store = TableStore.fresh(spark, "forecast")
    with Scratch(spark) as scratch:
        store.replace(
            forecast=forecast.forecast_demand(scratch.keep(monthly_df), first_month)
        )
    store.replace(evaluation=forecast.compute_forecast_errors(store.read("forecast")))
    return store.read("forecast")


def impute_ticket_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for feed rows with a missing price, and for a 10% holdout of the rest."""
    feed_df = read_feed(spark, data_dir, "wide_sales")
    return prices.estimate_prices(feed_df, TableStore.fresh(spark, "price-model"))


def theater_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theater's weekly occupancy pattern and segment, and write segment profiles."""
    store = TableStore.fresh(spark, "segments")
    with Scratch(spark) as scratch:
        patterns_df = scratch.keep(
            segments.compute_weekly_patterns(Star.read(spark, data_dir))
        )
        store.replace(theaters=segments.with_segments(patterns_df))
    store.replace(segments=segments.compute_segment_profiles(store.read("theaters")))
    return store.read("theaters")


def recommend_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five current titles each theater has not shown, ranked by audience fit."""
    star = Star.read(spark, data_dir)
    store = TableStore.fresh(spark, "bookings")
    with Scratch(spark) as scratch:
        title_runs_df = scratch.keep(bookings.aggregate_title_runs(star))
        if title_runs_df.isEmpty():
            store.replace(
                suggestions=empty_dataframe(spark, bookings.SUGGESTIONS_SCHEMA)
            )
        else:
            store.replace(suggestions=bookings.suggest_titles(title_runs_df, scratch))
    theaters_df = star.dimensions["dim_theater"].select("theater_id", "theater", "city")
    return theaters_df.join(store.read("suggestions"), "theater_id")
