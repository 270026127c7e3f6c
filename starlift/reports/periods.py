"""Year-over-year and year-to-date comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    explode,
    expr,
    lag,
    lit,
    month,
    posexplode,
    sequence,
    when,
    year,
)

from starlift.functions.cells import date_key
from starlift.functions.ratios import growth_percent
from starlift.reports.star import (
    DATE_ATTRIBUTES,
    MONEY,
    PERIODS,
    Star,
    sum_by,
    total_of,
)


def with_prior_year(
    star: Star,
    by: Sequence[str],
    measures: Sequence[str],
    *,
    like_for_like: bool = True,
) -> DataFrame:
    """Return `Star.totals` plus `prior_<measure>`, the sum for the same period a year earlier.

    Each daily total is emitted twice: on its own date, and as the prior value a year later.
    Grouping and date filters apply equally to both, so the comparison never skips over a missing
    year. With `like_for_like`, periods are cut off at the end of the calendar, so a partial final
    year is compared with the same part of the prior year. A group appears if it has facts in
    either period, with null for the other.
    """

    def align_dates(daily: DataFrame) -> DataFrame:
        dates = posexplode(
            array("show_date", *_next_year_dates(single_days="show_date" in by))
        )
        df = daily.select(
            *daily.drop("show_date").columns, dates.alias("use", "show_date")
        )
        df = df.withColumns({name: expr(period) for name, period in PERIODS.items()})
        show_date = col("show_date")
        df = df.filter(
            show_date <= star.last_day() if like_for_like else show_date.isNotNull()
        )
        if "weekday_name" in (*by, *star.selections):
            by_date = star.dimensions["dim_date"].groupBy("show_date")
            df = df.join(
                by_date.agg(F.min("weekday_name").alias("weekday_name")), "show_date"
            )
        for name in date_filter_cols:
            df = df.filter(star.selected(name))
        return df

    date_filter_cols = star.selections.keys() & DATE_ATTRIBUTES
    base_star = star.lifting(*DATE_ATTRIBUTES)
    if date_filter_cols and "date_id" in star.facts.columns:
        # Collect the date ids (bounded by the calendar size) to push the filter down to the scan.
        aligned_dates = align_dates(
            star.dimensions["dim_date"].select("date_id", "show_date")
        )
        date_ids = aligned_dates.agg(collect_set("date_id")).first()[0]
        base_star = base_star.over(star.facts.filter(col("date_id").isin(date_ids)))
    non_date_cols = [name for name in by if name not in DATE_ATTRIBUTES]
    is_prior = col("use") > 0
    return (
        align_dates(base_star.totals([*non_date_cols, "show_date"], measures))
        .groupBy(*by)
        .agg(
            *(total_of(name, ~is_prior) for name in measures),
            *(total_of(name, is_prior).alias(f"prior_{name}") for name in measures),
        )
    )


def build_date_spine(dates: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest `show_date`."""
    show_date = col("show_date")
    date_range = dates.agg(sequence(F.min(show_date), F.max(show_date)).alias("days"))
    return date_range.select(explode("days").alias("show_date")).select(
        date_key(show_date).alias("date_id"),
        show_date,
        year(show_date).alias("show_year"),
        month(show_date).alias("show_month"),
        dayofmonth(show_date).alias("show_day"),
        date_format(show_date, "EEEE").alias("weekday_name"),
        add_months(show_date, -12).alias("prior_date"),
    )


def year_to_date(star: Star, members: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Compute daily and year-to-date revenue, with prior-year values, per member and day.

    `members` holds distinct attribute values, and `date_spine` comes from `build_date_spine`. Days
    and members without facts are included.
    """
    by = members.columns
    days = date_spine.agg(collect_list("show_date")).scalar()
    zero_rows = members.select(*by, days.alias("days")).select(
        *by, explode("days").alias("show_date"), lit(0).alias("revenue")
    )
    sales = star.totals([*by, "show_date"], ["revenue"])
    daily = sum_by(sales.unionByName(zero_rows), [*by, "show_date"], ["revenue"])

    # Each member has one row per calendar day, so the prior-year row is 365 or 366 rows back.
    window = Window.partitionBy(*by).orderBy("show_date")
    ytd_window = Window.partitionBy(*by, year("show_date")).orderBy("show_date")
    spans_leap_day = datediff("show_date", add_months("show_date", -12)) == 366

    def lag_one_year(name: str) -> Column:
        leap_lag = when(spans_leap_day, lag(name, 366).over(window))
        return coalesce(leap_lag.otherwise(lag(name, 365).over(window)), lit(0))

    return (
        daily.repartition(*by)
        .withColumn("ytd_revenue", F.sum("revenue").over(ytd_window).cast(MONEY))
        .withColumns(
            {f"prior_{name}": lag_one_year(name) for name in ("revenue", "ytd_revenue")}
        )
        .withColumn(
            "ytd_growth_pct",
            growth_percent(col("ytd_revenue"), col("prior_ytd_revenue")),
        )
    )


def _next_year_dates(single_days: bool) -> list[Column]:
    """Return the dates that take their prior-year value from `show_date`.

    At period grain, 29 February maps to the end of the next February. At daily grain it maps to no
    date, and 28 February also maps to 29 February if the next year is a leap year.
    """
    next_year_date = add_months("show_date", 12)
    if not single_days:
        return [next_year_date]
    candidates = (next_year_date, date_add(next_year_date, 1))
    return [when(add_months(day, -12) == col("show_date"), day) for day in candidates]
