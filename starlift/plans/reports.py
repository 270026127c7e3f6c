"""Management report jobs, computed from the stored star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starlift.reports import estimates, kpis, periods
from starlift.reports.refresh import SCORECARD, refresh_report
from starlift.reports.star import Star
from starlift.reports.summary import RunningTotals
from starlift.schemas import STAR_TABLES
from starlift.sources.store import TableStore
from starlift.sources.tables import read_tables
from starlift.workspace import new_temp_path, written


def base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate showings, tickets, capacity and revenue by theater and month."""
    return Star.read(spark, data_dir).totals(["theater_id", "month_start"])


def kpi_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occupancy with its goal by theater and year."""
    by = ["theater_id", "show_year", "theater", "city"]
    return kpis.occupancy(Star.read(spark, data_dir), by).drop("status")


def kpi_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per showing and like-for-like revenue growth by city and year."""
    return kpis.revenue_growth(Star.read(spark, data_dir), ["city", "show_year"]).drop(
        "status"
    )


def kpi_film_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tickets sold, attendance target and occupancy by title."""
    return kpis.film_demand(Star.read(spark, data_dir), ["title"]).drop(
        "color", "status"
    )


def kpi_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance and occupancy by city and weekday, classified as peak or off-peak."""
    return kpis.weekday_attendance(Star.read(spark, data_dir), ["city"]).drop("status")


def kpi_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per showing by year and room type, with yearly premium/standard revenue."""
    share = kpis.premium_share(Star.read(spark, data_dir), ["show_year", "room_type"])
    return share.drop("goal_met", "color", "status")


def kpi_premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from premium rooms by city and year."""
    share = kpis.premium_share(Star.read(spark, data_dir), ["city", "show_year"])
    return share.drop("showings", "revenue_per_showing", "status")


def kpi_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tickets sold and like-for-like ticket growth by city and year."""
    return kpis.ticket_growth(Star.read(spark, data_dir), ["city", "show_year"]).drop(
        "status"
    )


def kpi_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue and ticket growth by theater and month."""
    by = ["theater_id", "month_start"]
    return periods.with_prior_year(
        Star.read(spark, data_dir), by, ["revenue", "tickets"]
    ).select(
        *by,
        "revenue",
        "prior_revenue",
        "tickets",
        "prior_tickets",
        kpis.yoy_growth_pct("revenue").alias("revenue_growth_pct"),
        kpis.yoy_growth_pct("tickets").alias("ticket_growth_pct"),
    )


def city_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status labels for four goals by city and year, scanning the fact table once."""
    star = Star.read(spark, data_dir)
    totals = star.totals(["city", "show_year", "show_date", "room_type"])
    daily_star = star.over(written(totals, new_temp_path(spark, "daily-totals")))
    return kpis.status_board(daily_star, ["city", "show_year"])


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPI cards on the report's cover page."""
    return kpis.cover_cards(Star.read(spark, data_dir))


def rank_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by tickets sold within each year."""
    return kpis.rank_members(Star.read(spark, data_dir), "title", ["show_year"])


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by tickets sold, both within each genre and overall."""
    return kpis.rank_members_with_overall(Star.read(spark, data_dir), "city", ["genre"])


def top_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most watched title for each city and day."""
    return kpis.top_member(Star.read(spark, data_dir), "title", ["city", "show_date"])


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the most tickets sold for each title."""
    return kpis.top_member(Star.read(spark, data_dir), "city", ["title"])


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subtotals for every drill-down by year, city, genre and room type."""
    attributes = ["show_year", "city", "genre", "room_type"]
    store = TableStore.fresh(spark, "report")
    store.replace(subtotals=kpis.subtotals(Star.read(spark, data_dir), attributes))
    return store.read("subtotals")


def sliced_scorecard(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("city",),
    selections: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a scorecard filtered by `selections`, ranking the last attribute of `by`.

    The default filters select three genres in 3D and VIP rooms from February to June 2021, for
    cities that have a theater in the city center.
    """
    star = Star.read(spark, data_dir)
    if selections is None:
        central_theaters = star.dimensions["dim_theater"].filter(
            col("zone_name") == "Centro"
        )
        selections = {
            "show_date": col("show_date").between(date(2021, 2, 1), date(2021, 6, 30)),
            "room_type": col("room_type").isin("3D", "VIP"),
            "genre": col("genre").isin("Comedia", "Drama", "Terror"),
            "city": col("city").isin(central_theaters.select("city")),
        }
    *partition_cols, member_col = by
    return kpis.scorecard(star.selecting(**selections), member_col, partition_cols)


def daily_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date spine and compute each city's year-to-date revenue over it."""
    star = Star.read(spark, data_dir)
    store = TableStore.fresh(spark, "report")
    store.replace(calendar=periods.build_date_spine(star.dimensions["dim_date"]))
    cities = star.dimensions["dim_theater"].select("city").distinct()
    return periods.year_to_date(star, cities, store.read("calendar"))


def film_run_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's demand by week since release."""
    return kpis.run_curve(Star.read(spark, data_dir))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full management report and return its yearly scorecard."""
    store = TableStore.fresh(spark, "report")
    refresh_report(read_tables(spark, data_dir, STAR_TABLES), store)
    return store.read(SCORECARD)


def monthly_totals_upsert(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Merge the facts loaded before, during and after `year` into monthly totals per theater.

    The last batch is replayed to simulate a restart. The merge is idempotent, so it counts once.
    """
    star = Star.read(spark, data_dir)
    start, end = (lit(date(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
    loaded_at = col("loaded_at")
    batch_filters = {
        "before": loaded_at < start,
        "during": (loaded_at >= start) & (loaded_at < end),
        "after": loaded_at >= end,
    }
    store = TableStore.fresh(spark, "report")
    totals = RunningTotals(store, "monthly_totals", ["theater_id", "month_start"])
    for batch_id in [*batch_filters, "after"]:
        totals.merge(batch_id, star.over(star.facts.filter(batch_filters[batch_id])))
    return totals.read()


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-showing occupancy quantiles by city and room type."""
    return estimates.estimate_occupancy_quantiles(
        Star.read(spark, data_dir), ["city", "room_type"]
    )


def approx_titles_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct title count per month, per year and overall."""
    return estimates.estimate_distinct_titles(Star.read(spark, data_dir), ["city"])
