"""Check the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from starlift.plans import feeds, quality, reports
from starlift.reports.refresh import refresh_report
from starlift.reports.star import Star
from starlift.schemas import FACTS, STAR_TABLES
from starlift.sources.tables import read_table, read_tables
from starlift.warehouse.tables import Warehouse
from starlift.warehouse.validation import parse_valid_values, validate_sales
from starlift.workspace import Scratch
from tests.support.rows import make_fact, make_film, write_star_schema


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        feeds.resolve_keys_all_matches,
        quality.check_rows,
        quality.null_profile,
        quality.warehouse_audit,
        reports.daily_calendar_growth,
        reports.kpi_monthly_growth,
        reports.rank_cities,
        reports.sliced_scorecard,
        reports.summary_cards,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark, small_data, plan_of, job, no_broadcast
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(job(spark, small_data))
    )


def test_small_star_query_shuffles_once_and_prunes_columns(spark, small_data, plan_of):
    dramas = Star.read(spark, small_data).selecting(genre=col("genre") == "Drama")
    plan = plan_of(dramas.totals(["city"], ["tickets"]))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "ReadSchema: struct<film_id:bigint,theater_id:bigint,tickets:int>" in plan
    assert "EqualTo(genre,Drama)" in plan
    assert "dim_room" not in plan


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, small_data, plan_of, no_broadcast
):
    plan_tree = plan_of(
        Star.read(spark, small_data).totals(["title"], ["tickets"])
    ).split("\n\n")[0]
    assert "HashAggregate" in plan_tree.partition("SortMergeJoin")[2]


def test_sync_prunes_partitions_to_incoming_sales_years(
    spark, small_data, store, plan_of
):
    warehouse = Warehouse.adopt(store, small_data, copy=[FACTS])
    plan = plan_of(
        warehouse.unstored(read_table(spark, small_data, FACTS), [2019, 2021])
    )
    assert re.search(r"PartitionFilters: .*date_year#\w+ IN \(2019,2021\)", plan)


def test_validation_needs_no_shuffle_and_cleans_each_cell_once(
    spark, small_data, plan_of
):
    feed = read_table(spark, small_data, "wide_sales")
    assert not re.search("Exchange|Python", plan_of(validate_sales(feed)))
    assert (
        plan_of(parse_valid_values(feed, ["tickets"]).filter("tickets > 5")).count(
            "translate("
        )
        == 1
    )


def test_scorecard_pushes_down_date_and_room_type_filters(spark, small_data, plan_of):
    plan = plan_of(reports.sliced_scorecard(spark, small_data))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    months = {
        date_id[:6]
        for date_id in re.search(r"In\(date_id, \[([\d,]+)", pushed_filters)[1].split(
            ","
        )
    }
    assert months == {
        f"{year}0{month}" for year in (2020, 2021) for month in range(2, 7)
    }
    assert "Or(In(room_type, [3D,VIP]),In(room_type, [VIP,XD]))" in pushed_filters


@pytest.mark.parametrize("job", [quality.approx_feed_profile, quality.null_profile])
def test_profiling_aggregates_values_before_shuffle(spark, small_data, plan_of, job):
    shuffles = re.findall(
        r"hashpartitioning\((.*)\), ENSURE", plan_of(job(spark, small_data))
    )
    assert len(shuffles) == 1 and "text" not in shuffles[0]


def test_refresh_materializes_no_table_near_fact_grain(
    spark, store, tmp_path, monkeypatch
):
    facts = [
        make_fact(0, f"2020-03-{day}", film_id=n)
        for day in range(10, 30)
        for n in range(20)
    ]
    data_dir = write_star_schema(
        tmp_path / "star", facts, dim_film=[make_film(n, f"t{n}") for n in range(20)]
    )
    row_counts = []
    monkeypatch.setattr(
        Scratch, "keep", lambda _, df: row_counts.append(df.count()) or df
    )
    refresh_report(read_tables(spark, data_dir, STAR_TABLES), store)
    assert row_counts == [20, 20]
