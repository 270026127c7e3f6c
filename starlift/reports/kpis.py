"""The six KPI families and the cover cards. Each groups by the attributes passed as `by`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    floor,
    greatest,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    when,
)

from starlift.functions.ratios import growth_percent, percent, ratio
from starlift.operators.joins import lookup_join
from starlift.operators.ranking import with_dense_rank, top_member_by_total
from starlift.reports import goals
from starlift.reports.goals import Goal
from starlift.reports.periods import with_prior_year
from starlift.reports.star import BASE_MEASURES, MONEY, Star, sum_by, total_of

ALL_WEEKDAYS = "(all)"

_ROOM_CLASSES = {
    "premium_revenue": goals.PREMIUM_ROOMS,
    "standard_revenue": goals.STANDARD_ROOMS,
}


def occupancy_pct() -> Column:
    """Return tickets as a percentage of capacity (a ratio of sums, not a mean of ratios)."""
    return percent(col("tickets"), col("capacity"))


def revenue_per_showing() -> Column:
    """Return revenue divided by the number of showings (fact rows)."""
    return ratio(col("revenue"), col("showings"))


def occupancy(star: Star, by: Sequence[str], goal: Goal = goals.OCCUPANCY) -> DataFrame:
    """Compute the percentage of seats sold and its attainment against the target."""
    return (
        star.totals(by, ["tickets", "capacity"])
        .withColumn("occupancy_pct", occupancy_pct())
        .withColumn(
            "attainment_pct", ratio(col("occupancy_pct") * 100, lit(goal.target))
        )
        .withColumns(goal.verdict("occupancy_pct"))
    )


def revenue_growth(
    star: Star, by: Sequence[str], goal: Goal = goals.REVENUE_GROWTH
) -> DataFrame:
    """Compute revenue per showing and the year-over-year growth of total revenue."""
    return (
        with_prior_year(star, by, ["showings", "revenue"])
        .select(
            *by,
            coalesce("showings", lit(0)).alias("showings"),
            "revenue",
            "prior_revenue",
            revenue_per_showing().alias("revenue_per_showing"),
            yoy_growth_pct("revenue").alias("growth_pct"),
        )
        .withColumns(goal.verdict("growth_pct"))
    )


def ticket_growth(
    star: Star, by: Sequence[str], goal: Goal = goals.CITY_GROWTH
) -> DataFrame:
    """Compute tickets sold and their year-over-year growth."""
    return (
        with_prior_year(star, by, ["tickets"])
        .withColumn("growth_pct", yoy_growth_pct("tickets"))
        .withColumns(goal.verdict("growth_pct", "growing"))
    )


def yoy_growth_pct(measure: str) -> Column:
    """Return the year-over-year growth percentage of a measure from `with_prior_year`."""
    return growth_percent(col(measure), col(f"prior_{measure}"))


def film_demand(
    star: Star, by: Sequence[str], goal: Goal = goals.FILM_DEMAND
) -> DataFrame:
    """Compare tickets sold with the number needed to reach the target occupancy."""
    return (
        star.totals(by, ["tickets", "capacity"])
        .withColumn("target_tickets", col("capacity") * (goal.target / 100))
        .withColumn("occupancy_pct", occupancy_pct())
        .withColumns(goal.verdict("occupancy_pct", "high_demand"))
    )


def weekday_attendance(
    star: Star, by: Sequence[str], goal: Goal = goals.PEAK_DAY
) -> DataFrame:
    """Compute totals per weekday, plus an `ALL_WEEKDAYS` row with the mean across weekdays."""
    weekday = when(grouping("weekday_name") == 1, ALL_WEEKDAYS).otherwise(
        col("weekday_name")
    )
    return (
        star.totals([*by, "weekday_name"], ["tickets", "capacity"])
        .groupingSets([[*by, "weekday_name"], list(by)], *by, "weekday_name")
        .agg(
            weekday.alias("label"),
            avg("tickets").alias("mean_tickets"),
            avg("capacity").alias("mean_capacity"),
            percent(F.sum("tickets"), F.sum("capacity")).alias("occupancy_pct"),
        )
        .withColumns(
            {"weekday_name": col("label"), **goal.verdict("occupancy_pct", "peak")}
        )
        .drop("label")
    )


def premium_share(
    star: Star, by: Sequence[str], goal: Goal = goals.PREMIUM_SHARE
) -> DataFrame:
    """Compute total, premium and standard room revenue, and the premium share.

    Premium and standard revenue ignore any `room_type` filter and the row's own room type. When
    grouped by `room_type`, they repeat on every row and `premium_pct` can exceed 100.
    """
    group_cols = [name for name in by if name != "room_type"]
    by_type = star.lifting("room_type").totals(
        [*group_cols, "room_type"], ["showings", "revenue"]
    )
    window = Window.partitionBy(*group_cols)
    class_revenues = {
        name: F.sum(when(col("room_type").isin(*room_types), col("revenue"))).over(
            window
        )
        for name, room_types in _ROOM_CLASSES.items()
    }
    return (
        by_type.withColumns(class_revenues)
        .filter(star.selected("room_type"))
        .groupBy(*by)
        .agg(
            total_of("showings"),
            total_of("revenue"),
            *(F.max(name).cast(MONEY).alias(name) for name in class_revenues),
        )
        .withColumn("revenue_per_showing", revenue_per_showing())
        .withColumn("premium_pct", percent(col("premium_revenue"), col("revenue")))
        .withColumns(goal.verdict("premium_pct"))
    )


def status_board(star: Star, by: Sequence[str]) -> DataFrame:
    """Return one row per group and KPI with its `value`, `target`, `status` and `color`."""
    kpi_specs = {
        "occupancy": (occupancy, "occupancy_pct", goals.OCCUPANCY),
        "revenue_growth": (revenue_growth, "growth_pct", goals.REVENUE_GROWTH),
        "premium_share": (premium_share, "premium_pct", goals.PREMIUM_SHARE),
        "ticket_growth": (ticket_growth, "growth_pct", goals.CITY_GROWTH),
    }
    kpi_dfs = (
        compute_kpi(star, by, goal).select(
            *by,
            lit(name).alias("kpi"),
            col(measure).alias("value"),
            lit(float(goal.target)).alias("target"),
            "status",
            "color",
        )
        for name, (compute_kpi, measure, goal) in kpi_specs.items()
    )
    return reduce(DataFrame.unionByName, kpi_dfs)


def rank_members(star: Star, member: str, within: Sequence[str] = ()) -> DataFrame:
    """Compute a dense `ticket_rank` over all members, then apply the filter on `member`."""
    totals = star.lifting(member).totals([*within, member], ["tickets"])
    return with_dense_rank(totals, within, "tickets", "ticket_rank").filter(
        star.selected(member)
    )


def rank_members_with_overall(
    star: Star, member: str, within: Sequence[str]
) -> DataFrame:
    """Rank like `rank_members` and add each member's `overall_rank` across all groups."""
    totals = star.lifting(member).totals([*within, member], ["tickets"])
    overall = with_dense_rank(
        sum_by(totals, [member], ["tickets"]), [], "tickets", "overall_rank"
    )
    ranked = with_dense_rank(totals, within, "tickets", "ticket_rank")
    return lookup_join(ranked, overall.drop("tickets"), [member]).filter(
        star.selected(member)
    )


def top_member(star: Star, member: str, within: Sequence[str] = ()) -> DataFrame:
    """Return each group's top member by tickets, with its share of the group's tickets."""
    return (
        star.totals([*within, member], ["tickets"])
        .groupBy(*within)
        .agg(
            top_member_by_total(member, "tickets").alias(member),
            F.max("tickets").alias("tickets"),
            percent(F.max("tickets"), F.sum("tickets")).alias("share_pct"),
        )
    )


def cover_cards(
    star: Star, by: Sequence[str] = (), *, titles: Star | None = None
) -> DataFrame:
    """Compute showings, tickets, revenue, mean per-showing occupancy, top film and top city.

    If `star` is pre-aggregated without `title`, pass the same facts summed by title as `titles`.
    """
    measures = ["showings", "tickets", "revenue", "occupancy_points"]
    is_city = col("is_city")
    is_title = ~col("is_city")
    if titles:
        cities = star.totals([*by, "city"], measures).withColumn("is_city", lit(True))
        films = titles.totals([*by, "title"], ["tickets"]).withColumn(
            "is_city", lit(False)
        )
        member_totals = cities.unionByName(films, allowMissingColumns=True)
    else:
        member_totals = (
            star.totals([*by, "title", "city"], measures)
            .groupingSets([[*by, "title"], [*by, "city"]], *by, "title", "city")
            .agg((grouping("title") == 1).alias("is_city"), *map(total_of, measures))
        )
    return (
        member_totals.groupBy(*by)
        .agg(
            *(total_of(name, is_city) for name in measures),
            top_member_by_total("title", "tickets", is_title).alias("top_film"),
            top_member_by_total("city", "tickets", is_city).alias("top_city"),
        )
        .select(
            *by,
            coalesce("showings", lit(0)).alias("showings"),
            "tickets",
            "revenue",
            ratio(col("occupancy_points"), col("showings")).alias("mean_occupancy_pct"),
            "top_film",
            "top_city",
        )
    )


def subtotals(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Compute the base measures and distinct title count for every subset of `attributes`.

    `grain` is a bitmask of the rolled-up attributes, with the first attribute as the highest bit.
    Facts are pre-aggregated by title, so the cube expands aggregated rows instead of fact rows.
    """
    return (
        star.totals([*attributes, "title"])
        .cube(*attributes)
        .agg(
            grouping_id().cast("int").alias("grain"),
            *map(total_of, BASE_MEASURES),
            count_distinct("title").alias("titles"),
        )
        .select(
            "grain",
            *attributes,
            "showings",
            "tickets",
            "capacity",
            "titles",
            "revenue",
            occupancy_pct().alias("occupancy_pct"),
            revenue_per_showing().alias("revenue_per_showing"),
        )
    )


def scorecard(star: Star, member: str, within: Sequence[str] = ()) -> DataFrame:
    """Build a report page with one row per selected member that has facts matching the filters.

    Three measures each override one filter: `prior_revenue` shifts the dates back a year,
    `premium_revenue` uses the premium room types, and `ticket_rank` ranks over all members. A
    filter on `show_date` is shifted in full, even if it extends past the end of the calendar.
    """
    by = [*within, member]
    group_cols = [name for name in by if name != "room_type"]
    measures = ["tickets", "capacity", "revenue"]
    all_members = star.lifting(member)
    is_premium = col("room_type").isin(*goals.PREMIUM_ROOMS)
    by_type = with_prior_year(
        all_members.selecting(room_type=all_members.selected("room_type") | is_premium),
        [*group_cols, "room_type"],
        measures,
        like_for_like="show_date" not in star.selections,
    )
    premium = when(is_premium, col("revenue"))
    totals = (
        by_type.withColumn(
            "premium_revenue", F.sum(premium).over(Window.partitionBy(*group_cols))
        )
        .filter(all_members.selected("room_type"))
        .groupBy(*by)
        .agg(
            *map(total_of, [*measures, "prior_revenue"]),
            F.max("premium_revenue").cast(MONEY).alias("premium_revenue"),
        )
        .filter(isnotnull("tickets"))
    )
    return (
        with_dense_rank(totals, within, "tickets", "ticket_rank")
        .filter(star.selected(member))
        .select(
            *by,
            "tickets",
            "revenue",
            "prior_revenue",
            "premium_revenue",
            occupancy_pct().alias("occupancy_pct"),
            yoy_growth_pct("revenue").alias("growth_pct"),
            "ticket_rank",
        )
    )


def run_curve(star: Star, goal: Goal = goals.FILM_DEMAND) -> DataFrame:
    """Compute each film's weekly demand. Week 1 starts on release day; previews are week 0."""
    measures = ["showings", "tickets", "capacity"]
    daily = star.totals(["film_id", "release_date", "show_date"], measures)
    week = greatest(floor(datediff("show_date", "release_date") / 7) + 1, lit(0))
    weekly = sum_by(
        daily.withColumn("week_no", week.cast("int")), ["film_id", "week_no"], measures
    )
    film_window = Window.partitionBy("film_id").orderBy("week_no")
    prior_week = F.sum("tickets").over(film_window.rangeBetween(-1, -1))
    return weekly.select(
        "film_id",
        "week_no",
        "showings",
        "tickets",
        F.sum("tickets").over(film_window).alias("cumulative_tickets"),
        occupancy_pct().alias("occupancy_pct"),
        when(prior_week.isNotNull(), percent(col("tickets"), prior_week)).alias(
            "hold_pct"
        ),
        goal.met(occupancy_pct()).alias("high_demand"),
    )
