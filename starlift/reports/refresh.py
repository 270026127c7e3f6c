"""The management report: yearly tables for the six KPI families, cover cards and a scorecard."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from starlift.quality.audit import orphan_counts
from starlift.reports import kpis
from starlift.reports.star import BASE_MEASURES, Star
from starlift.sources.store import TableStore
from starlift.workspace import Scratch, side_by_side

log = logging.getLogger(__name__)

SCORECARD = "yearly_scorecard"

# All report tables derive from aggregates at two grains, neither of which grows with fact volume.
DAILY_GRAIN = ["show_year", "show_date", "weekday_name", "city", "room_type"]
TITLE_GRAIN = ["show_year", "title"]


def refresh_report(tables: Mapping[str, DataFrame], store: TableStore) -> None:
    """Rebuild the report from the six star schema `tables`, overwriting it in a single commit.

    Orphan facts (those missing a row in any dimension) are excluded from all results and counted
    in the `relationships` table.
    """
    star = Star.of(tables)
    aggregate = replace(star, complete=True).totals
    with Scratch(store.spark) as scratch, store.transaction() as txn:
        daily, titles, relationships = side_by_side(
            store.spark,
            partial(
                scratch.keep,
                aggregate(DAILY_GRAIN, [*BASE_MEASURES, "occupancy_points"]),
            ),
            partial(scratch.keep, aggregate(TITLE_GRAIN, ["tickets", "capacity"])),
            lambda: txn.write(
                "relationships",
                orphan_counts(tables),
                replace=True,
                figures={"broken": F.sum("orphan_facts")},
            ),
        )
        if orphan_key_count := relationships.figures["broken"]:
            log.warning(
                "%d member ids of facts point to no dimension row", orphan_key_count
            )
        txn.write_all(
            _build_report_tables(star.over(daily), star.over(titles)), replace=True
        )
        written_tables = {write.table: store.scan(write) for write in txn.writes}
        txn.write(SCORECARD, _build_scorecard(written_tables), replace=True)


def _build_report_tables(star: Star, titles: Star) -> dict[str, DataFrame]:
    year = "show_year"
    return {
        "occupancy": kpis.occupancy(star, [year]),
        "revenue_growth": kpis.revenue_growth(star, [year]),
        "film_demand": kpis.film_demand(titles, [year, "title"]),
        "weekday_attendance": kpis.weekday_attendance(star, [year]),
        "premium_share": kpis.premium_share(star, [year]),
        "city_growth": kpis.ticket_growth(star, [year, "city"]),
        "yearly_cards": kpis.cover_cards(star, [year], titles=titles),
        "summary_cards": kpis.cover_cards(star, titles=titles),
    }


def _build_scorecard(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per year with facts. Unioning the tables combines them in a single shuffle."""
    columns_by_table = {
        "yearly_cards": ["showings", "tickets", "revenue", "top_film", "top_city"],
        "occupancy": ["occupancy_pct"],
        "premium_share": ["premium_pct"],
        "revenue_growth": ["growth_pct"],
        "film_demand": ["high_demand"],
        "weekday_attendance": ["weekday_name", "peak"],
        "city_growth": ["growing"],
    }
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            report[table].select("show_year", *cols)
            for table, cols in columns_by_table.items()
        ),
    )
    is_single_weekday = col("weekday_name") != kpis.ALL_WEEKDAYS
    return (
        unioned.groupBy("show_year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (
                    "showings",
                    "tickets",
                    "revenue",
                    "occupancy_pct",
                    "premium_pct",
                )
            ),
            F.max("growth_pct").alias("revenue_growth_pct"),
            count_if("high_demand").alias("high_demand_titles"),
            count_if(col("peak") & is_single_weekday).alias("peak_weekdays"),
            count_if("growing").alias("growing_cities"),
            F.max("top_film").alias("top_film"),
            F.max("top_city").alias("top_city"),
        )
        .filter(isnotnull("showings"))
    )
