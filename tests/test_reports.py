"""Test report measures on datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from starlift.reports import kpis, periods
from starlift.reports.goals import AMBER, GREEN, RED, Goal
from starlift.reports.refresh import SCORECARD, refresh_report
from starlift.reports.star import Star
from starlift.reports.summary import RunningTotals
from starlift.schemas import STAR_TABLES
from starlift.sources.store import TableStore
from starlift.sources.tables import read_tables
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import day, make_fact, make_film, make_room, write_star_schema


@pytest.fixture
def star_of(spark, tmp_path):
    def build_star(*facts, **dimensions):
        return Star.read(
            spark, write_star_schema(tmp_path / "star", facts, **dimensions)
        )

    return build_star


def test_occupancy_uses_ratio_of_sums_and_cover_cards_use_mean(star_of):
    star = star_of(
        make_fact(1),
        make_fact(2, tickets=300, room_id=2),
        dim_room=[make_room(1), make_room(2, 300)],
    )
    assert collect_sorted_tuples(
        kpis.occupancy(star, []), "occupancy_pct", "attainment_pct"
    ) == [(87.5, 125)]
    assert collect_sorted_tuples(kpis.cover_cards(star), "mean_occupancy_pct") == [
        (75,)
    ]


def test_goal_thresholds_are_inclusive_and_configurable(star_of):
    star = star_of(
        *(
            make_fact(tickets, tickets=tickets, theater_id=tickets)
            for tickets in (54, 55, 69, 70)
        )
    )
    statuses = collect_sorted_tuples(
        kpis.occupancy(star, ["theater_id"]), "tickets", "color", "status"
    )
    assert statuses == [
        (54, RED, "Below goal"),
        (55, AMBER, "Below goal"),
        (69, AMBER, "Below goal"),
        (70, GREEN, "Goal met"),
    ]
    custom_goal_df = kpis.occupancy(star, [], Goal(60, labels=("Bien", "Mal")))
    assert collect_sorted_tuples(custom_goal_df, "status") == [("Bien",)]


def test_year_over_year_growth_does_not_skip_missing_years(star_of):
    star = star_of(make_fact(1, "2022-05-01"), make_fact(2, "2024-05-01"))
    growth = kpis.ticket_growth(star, ["show_year"])
    assert collect_sorted_tuples(
        growth, "show_year", "prior_tickets", "growth_pct", "color"
    ) == [
        (2022, None, 0, AMBER),
        (2023, 50, -100, RED),
        (2024, None, 0, AMBER),
    ]


def test_prior_year_handles_leap_days_at_month_and_day_grain(star_of):
    tickets_by_date = {
        "2023-02-28": 1,
        "2024-02-28": 10,
        "2024-02-29": 100,
        "2024-03-01": 5,
        "2025-02-28": 7,
    }
    star = star_of(
        *(
            make_fact(tickets, show_date, tickets)
            for show_date, tickets in tickets_by_date.items()
        )
    )
    assert collect_sorted_tuples(
        periods.with_prior_year(star, ["month_start"], ["tickets"])
    ) == [
        (date(2023, 2, 1), 1, None),
        (date(2024, 2, 1), 110, 1),
        (date(2024, 3, 1), 5, None),
        (date(2025, 2, 1), 7, 110),
    ]
    daily = collect_sorted_tuples(
        periods.with_prior_year(star, ["show_date"], ["tickets"])
    )
    assert [prior for _, _, prior in daily] == [None, 1, 1, None, 10]


def test_prior_year_shifts_weekday_filter_by_calendar_date(star_of):
    star = star_of(
        make_fact(1, "2019-03-02", 20),
        make_fact(2, "2020-03-02", 30),
        make_fact(3, "2020-03-03"),
    )
    mondays = star.selecting(weekday_name=col("weekday_name") == "Monday")
    assert collect_sorted_tuples(periods.with_prior_year(mondays, [], ["tickets"])) == [
        (30, 20)
    ]


def test_premium_revenue_overrides_room_type_filter(star_of):
    star = star_of(make_fact(1, tickets=5), make_fact(2, tickets=10, room_type_id=3))
    columns = ["revenue", "premium_revenue", "premium_pct"]
    assert collect_sorted_tuples(kpis.premium_share(star, ["room_type"]), *columns) == [
        (50, 100, 200),
        (100, 100, 100),
    ]
    only_2d = star.selecting(room_type=col("room_type") == "2D")
    assert collect_sorted_tuples(kpis.premium_share(only_2d, []), *columns) == [
        (50, 100, 200)
    ]


def test_weekday_attendance_averages_totals_not_showings(star_of):
    star = star_of(
        make_fact(1, tickets=10),
        make_fact(2, tickets=30),
        make_fact(3, "2020-03-03", 20),
    )
    means = collect_sorted_tuples(
        kpis.weekday_attendance(star, []), "weekday_name", "mean_tickets"
    )
    assert means == [("(all)", 30), ("Monday", 40), ("Tuesday", 20)]


def test_ties_share_rank_and_title_filter_preserves_rank(star_of):
    sales_by_film = {1: ("B", 9), 2: ("A", 4), 3: ("A", 5), 4: ("C", 4)}
    star = star_of(
        *(
            make_fact(film_id, tickets=tickets, film_id=film_id)
            for film_id, (_, tickets) in sales_by_film.items()
        ),
        dim_film=[
            make_film(film_id, title) for film_id, (title, _) in sales_by_film.items()
        ],
    )
    assert collect_sorted_tuples(kpis.rank_members(star, "title")) == [
        ("A", 9, 1),
        ("B", 9, 1),
        ("C", 4, 2),
    ]
    only_c = star.selecting(title=col("title") == "C")
    assert collect_sorted_tuples(kpis.rank_members(only_c, "title")) == [("C", 4, 2)]
    assert collect_sorted_tuples(
        kpis.scorecard(only_c, "title"), "title", "ticket_rank"
    ) == [("C", 2)]
    assert collect_sorted_tuples(kpis.top_member(star, "title"), "title") == [("A",)]


def test_date_spine_has_no_gaps(star_of):
    dates = star_of(dim_date=[day("2020-02-28"), day("2020-03-01")]).dimensions[
        "dim_date"
    ]
    assert collect_sorted_tuples(
        periods.build_date_spine(dates), "date_id", "prior_date"
    ) == [
        (20200228, date(2019, 2, 28)),
        (20200229, date(2019, 2, 28)),
        (20200301, date(2019, 3, 1)),
    ]


def test_refresh_overwrites_report_and_counts_orphan_facts(spark, tmp_path, store):
    versions = {
        "old": [make_fact(1, "2019-01-01")],
        "new": [make_fact(1), make_fact(2, film_id=9)],
    }
    for name, facts in versions.items():
        refresh_report(
            read_tables(spark, write_star_schema(tmp_path / name, facts), STAR_TABLES),
            store,
        )
    assert collect_sorted_tuples(store.read(SCORECARD), "show_year", "showings") == [
        (2020, 1)
    ]
    assert collect_sorted_tuples(store.read("film_demand"), "show_year", "title") == [
        (2020, "El faro")
    ]
    assert collect_sorted_tuples(
        store.read("relationships").filter("orphan_facts > 0")
    ) == [("dim_film", 1)]


def test_running_totals_merge_is_idempotent_across_restarts(spark, star_of, store):
    star = star_of(make_fact(1))
    for batch_id, is_new in [("a", True), ("b", True), ("a", False)]:
        totals = RunningTotals(TableStore(spark, store.root), "totals", ["city"])
        assert totals.merge(batch_id, star) == is_new
    assert collect_sorted_tuples(totals.read()) == [("Bogotá", 2, 100, 200, 1000, 2)]


def test_prior_year_shifts_full_date_range_even_beyond_calendar_end(star_of):
    star = star_of(
        make_fact(1, "2020-03-01", 10),
        make_fact(2, "2020-06-01", 20),
        make_fact(3, "2021-03-01", 30),
    )
    date_filter = col("show_date").between(date(2021, 2, 1), date(2021, 6, 30))
    scorecard = kpis.scorecard(star.selecting(show_date=date_filter), "city")
    assert collect_sorted_tuples(
        scorecard, "revenue", "prior_revenue", "growth_pct"
    ) == [(300, 300, 0)]
