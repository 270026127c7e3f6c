"""Validate model outputs and approximations against brute-force references and holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starlift.models import attendance, bookings, forecast, prices
from starlift.operators.components import connected_components
from starlift.plans import models, quality, reports
from starlift.plans.sql import build_statement
from starlift.reports.star import Star
from starlift.sources.tables import read_table
from starlift.workspace import Scratch
from tests.support import model
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.rows import (
    delivery,
    make_fact,
    make_film,
    make_dataframe,
    make_sale,
    make_theater,
    write_star_schema,
)

HOLDOUT_DATE = date(2022, 1, 1)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_component_ids(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def check_duplicate_groups(spark, data_dir):
    attributes = ["genre", "rating", "runtime", "release_date"]
    films = {
        row["film_id"]: (
            model.fold(row["title"]),
            [model.fold(str(row[name])) for name in attributes],
        )
        for row in model.table(data_dir, "dim_film")
    }

    def is_match(left, right):
        differences = sum(a != b for a, b in zip(left[1], right[1]))
        if left[0] == right[0]:
            return differences <= 1
        return differences == 0 and is_one_edit_apart(left[0], right[0])

    edges = [(a, b) for a, b in combinations(films, 2) if is_match(films[a], films[b])]
    groups = reference_component_ids(films, edges)
    sizes = Counter(groups.values())
    tickets = Counter()
    for row in model.table(data_dir, "fact_sales"):
        tickets[groups.get(row["film_id"])] += row["tickets"]
    expected = sorted(
        (key, group, sizes[group], tickets[group]) for key, group in groups.items()
    )
    assert (
        collect_sorted_tuples(models.film_duplicate_groups(spark, data_dir)) == expected
    )


def test_duplicate_groups_match_all_pairs_reference(spark, data_dir):
    check_duplicate_groups(spark, data_dir)


def test_duplicate_groups_with_short_random_titles(spark, tmp_path, no_broadcast):
    rng = random.Random(3)
    films = [
        make_film(
            film_id,
            "".join(rng.choices("aÁb🎬", k=rng.randrange(7))),
            runtime=rng.randrange(1, 4),
            genre=rng.choice("uvwxyz"),
        )
        for film_id in range(200)
    ]
    check_duplicate_groups(
        spark, write_star_schema(tmp_path, [make_fact(1)], dim_film=films)
    )


def test_connected_components_handles_long_chains_and_hub_across_arrow_batches(spark):
    edges = [(n, n + 1) for n in range(300) if n != 150] + [
        (999, n) for n in range(500, 600)
    ]
    random.Random(1).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    try:
        with Scratch(spark) as scratch:
            edges_df = spark.createDataFrame(edges, "left bigint, right bigint")
            actual = dict(
                collect_sorted_tuples(connected_components(edges_df, scratch))
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == reference_component_ids(
        {node for edge in edges for node in edge}, edges
    )


def check_effects(effects: pd.DataFrame):
    for margin in ("title", "theater_id"):
        sums = effects.groupby(margin)[["tickets", "expected_tickets"]].sum()
        assert np.allclose(sums.expected_tickets, sums.tickets, rtol=1e-5, atol=0)
    product = effects.capacity * effects.title_factor * effects.theater_factor
    assert np.allclose(effects.expected_tickets, product)
    assert np.average(
        effects.theater_factor, weights=effects.capacity
    ) == pytest.approx(1)
    assert (effects.groupby("title").title_factor.nunique() == 1).all()
    assert (effects.groupby("theater_id").theater_factor.nunique() == 1).all()
    assert (product > 0).all()


def test_effects_reproduce_title_and_theater_marginal_totals(spark, data_dir):
    check_effects(models.film_theater_effects(spark, data_dir).toPandas())


def test_effects_converge_when_theaters_share_few_titles(spark, tmp_path):
    facts = [
        make_fact(
            10 * theater + offset,
            tickets=20 + 7 * offset + theater,
            film_id=theater + offset,
            theater_id=theater,
        )
        for theater in range(1, 9)
        for offset in (0, 1)
    ]
    facts.append(make_fact(999, film_id=20, theater_id=20))
    films = [make_film(film_id, f"Title {film_id}") for film_id in range(1, 21)]
    data_dir = write_star_schema(tmp_path, facts, dim_film=films)
    check_effects(models.film_theater_effects(spark, data_dir).toPandas())


def check_converged(store):
    *_, (_, previous_loss), (_, final_loss) = collect_sorted_tuples(
        store.read("fitting"), "step", "loss"
    )
    assert previous_loss - final_loss < 1e-6 * final_loss


def test_ticket_predictions_outperform_baseline(spark, medium_data, store):
    star = Star.read(spark, medium_data)
    holdout = star.showings("seats", "show_date").where(
        col("show_date") >= HOLDOUT_DATE
    )
    predictions = attendance.predict_tickets(star, HOLDOUT_DATE, store).toPandas()
    predictions = predictions.merge(
        holdout.select("sale_id", "seats").toPandas(), how="outer"
    )
    mae = (predictions.predicted_tickets - predictions.tickets).abs().mean()
    assert predictions.predicted_tickets.between(0, predictions.seats).all()
    assert (
        mae <= 0.75 * (predictions.baseline_tickets - predictions.tickets).abs().mean()
    )
    assert store.read("evaluation").first().predicted_error == pytest.approx(mae)
    check_converged(store)


def test_predictions_ignore_holdout_labels(spark, small_data, store):
    star = Star.read(spark, small_data)
    tickets = when(col("date_id") >= 20220101, 1).otherwise(col("tickets"))
    modified_star = star.over(star.facts.withColumn("tickets", tickets))
    before, after = (
        collect_rows(
            attendance.predict_tickets(version, HOLDOUT_DATE, store).drop("tickets")
        )
        for version in (star, modified_star)
    )
    assert_same_rows(after, before)


def test_goal_probabilities_meet_auc_and_calibration_thresholds(
    spark, medium_data, store
):
    scored = attendance.predict_goal(
        Star.read(spark, medium_data), HOLDOUT_DATE, store
    ).toPandas()
    n_pos = scored.goal_met.sum()
    n_neg = (~scored.goal_met).sum()
    auc = (
        scored.goal_chance.rank()[scored.goal_met].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.8
    assert abs(scored.goal_chance.mean() - scored.goal_met.mean()) <= 0.1
    assert store.read("evaluation").first().area_under_roc == pytest.approx(auc)
    check_converged(store)


@pytest.mark.parametrize(
    "job", [models.predict_showing_tickets, models.predict_occupancy_goal]
)
@pytest.mark.parametrize(
    ("days", "predicted"),
    [(["2022-01-01"], 0), (["2021-12-31"], 0), (["2021-12-31", "2022-01-01"], 1)],
)
def test_prediction_handles_empty_and_single_row_splits(
    spark, tmp_path, job, days, predicted
):
    data_dir = write_star_schema(
        tmp_path, [make_fact(i, show_date) for i, show_date in enumerate(days)]
    )
    values = [row[-1] for row in collect_sorted_tuples(job(spark, data_dir))]
    assert len(values) == predicted and all(0 <= value <= 100 for value in values)


@pytest.mark.parametrize(
    "job",
    [
        models.predict_showing_tickets,
        models.predict_occupancy_goal,
        models.forecast_city_demand,
        models.impute_ticket_price,
    ],
)
def test_edge_case_rows_produce_finite_estimates(spark, awkward_data, job):
    values = [row[-1] for row in collect_sorted_tuples(job(spark, awkward_data))]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_prior_year_baseline(spark, sample_root, size):
    forecasts = models.forecast_city_demand(spark, str(sample_root / size)).toPandas()
    assert (forecasts.groupby("city").month_start.nunique() == 6).all()
    error = (forecasts.forecast_tickets - forecasts.tickets).abs().sum()
    assert error < (forecasts.baseline_tickets - forecasts.tickets).abs().sum()
    assert forecasts.forecast_tickets.sum() == pytest.approx(
        forecasts.tickets.sum(), rel=0.25
    )


def test_forecast_does_not_leak_future_data(spark):
    history = [("steady", date(2021, month, 1), 10, 1000) for month in range(1, 13)]
    history += [("closed", date(2020, 5, 1), 10, 1000)]
    future = [("steady", HOLDOUT_DATE, 99, 99_999), ("new", HOLDOUT_DATE, 5, 500)]
    schema = "city string, month_start date, showings bigint, tickets bigint"
    without_future, with_future = (
        forecast.forecast_demand(
            spark.createDataFrame(rows, schema), HOLDOUT_DATE, months=1
        )
        for rows in (history, history + future)
    )
    assert_same_rows(with_future, collect_rows(without_future.drop("tickets")))
    closed, steady = collect_sorted_tuples(with_future.drop("month_start"))
    assert closed == ("closed", 0, 0, 0.0)
    assert steady == ("steady", 99_999, 1000, pytest.approx(1000, rel=0.05))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_price_estimates_halve_baseline_error(spark, sample_root, size, store):
    data_dir = str(sample_root / size)
    training_prices = defaultdict(list)
    scored_room_types = {}
    for row in model.table(data_dir, "wide_sales"):
        cells = {name: model.clean(value) for name, value in row.items()}
        room_type, price = model.room_type(cells["tipo_sala"]), model.money(
            cells["precio_boleto_cop"]
        )
        if (
            room_type
            and 0 < len(cells["ciudad"] or "") <= 100
            and model.moment(cells["fecha_funcion"])
        ):
            if price and 0 < price < 10**8 and row["line_no"] % 10:
                training_prices[room_type].append(float(price))
            else:
                scored_room_types[row["source_file"], row["line_no"]] = room_type
    estimates = collect_sorted_tuples(
        prices.estimate_prices(read_table(spark, data_dir, "wide_sales"), store)
    )
    assert [row[:2] for row in estimates] == sorted(scored_room_types)
    median_prices = {
        room_type: np.median(values) for room_type, values in training_prices.items()
    }
    errors = [
        (
            abs(estimate - float(price)),
            abs(median_prices[scored_room_types[path, line]] - float(price)),
        )
        for path, line, price, estimate in estimates
        if price is not None
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= baseline_error / 2
    assert tuple(store.read("evaluation").first()) == pytest.approx(
        (model_error, baseline_error), rel=0.1
    )


def test_price_estimation_with_one_or_zero_training_rows(spark, store):
    feed = delivery(
        "a.csv",
        make_sale(precio_boleto_cop="12"),
        make_sale(precio_boleto_cop="gratis"),
    )
    estimates = prices.estimate_prices(make_dataframe(spark, "wide_sales", feed), store)
    assert collect_sorted_tuples(estimates) == [
        ("a.csv", 2, None, pytest.approx(12, rel=0.01))
    ]
    assert prices.estimate_prices(
        make_dataframe(spark, "wide_sales", feed[1:]), store
    ).isEmpty()


def test_holdout_prices_are_excluded_from_training(spark, store):
    feed = delivery(
        "a.csv", *[make_sale()] * 9, make_sale(precio_boleto_cop="9000", ciudad="Cali")
    )
    estimates = prices.estimate_prices(make_dataframe(spark, "wide_sales", feed), store)
    assert collect_sorted_tuples(estimates) == [
        ("a.csv", 10, Decimal(9000), pytest.approx(10, rel=0.01))
    ]


def test_segments_have_low_within_cluster_variance(spark, medium_data):
    segments = models.theater_segments(spark, medium_data).toPandas()
    features = segments.filter(like="_pct")
    centroids = features.groupby(segments.segment_no).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(segments)), segments.segment_no - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    monday, tuesday = "2020-03-02", "2020-03-03"
    facts = [make_fact(1, monday, 20), make_fact(2, tuesday, 60)]
    facts += [make_fact(theater, monday, 90, theater_id=theater) for theater in (3, 4)]
    rows = collect_sorted_tuples(
        models.theater_segments(spark, write_star_schema(tmp_path, facts))
    )
    assert rows[0][:8] == (1, 20, 60, 40, 40, 40, 40, 40)
    assert [row[-1] for row in rows] in ([1, 2, 2], [2, 1, 1])


def test_recommendations_are_recent_unseen_and_ranked(spark, medium_data):
    recommendations = models.recommend_bookings(spark, medium_data).toPandas()
    showings = Star.read(spark, medium_data).showings("title", "show_date").toPandas()
    last_show_dates = showings.groupby("title").show_date.max()
    assert recommendations.theater_id.nunique() == showings.theater_id.nunique()
    assert recommendations.merge(showings, on=["theater_id", "title"]).empty
    assert all(
        (last_show_dates.max() - last_show_dates[title]).days < 56
        for title in recommendations.title
    )
    for _, choices in recommendations.sort_values("choice_no").groupby("theater_id"):
        assert list(choices.choice_no) == [1, 2, 3, 4, 5]
        assert choices.appeal.is_monotonic_decreasing


def test_recommendations_reflect_sales_at_similar_theaters(spark, tmp_path):
    tickets_sold = {(1, 1): 50, (2, 1): 50, (2, 2): 90, (2, 3): 10}
    facts = [
        make_fact(i, tickets=tickets, theater_id=theater, film_id=film)
        for i, ((theater, film), tickets) in enumerate(tickets_sold.items())
    ]
    data_dir = write_star_schema(
        tmp_path,
        facts,
        dim_film=[make_film(1, "Known"), make_film(2, "Hit"), make_film(3, "Flop")],
        dim_theater=[make_theater(1), make_theater(2, "Cine Luna")],
    )
    recommendations = models.recommend_bookings(spark, data_dir)
    choices = collect_sorted_tuples(recommendations, "theater_id", "choice_no", "title")
    assert choices == [(1, 1, "Hit"), (1, 2, "Flop")]


def test_learned_preferences_outperform_popularity_and_determine_recommendations(
    spark, tmp_path
):
    """Ticket sales are high when the theater ID and film ID have the same parity."""
    facts = [
        make_fact(
            0,
            tickets=80 if (theater + film) % 2 == 0 else 20,
            theater_id=theater,
            film_id=film,
        )
        for theater in range(1, 17)
        for film in range(1, 31)
        if film not in (theater, theater + 1)
    ] * 20
    data_dir = write_star_schema(
        tmp_path,
        facts,
        dim_film=[make_film(film, str(film)) for film in range(1, 31)],
        dim_theater=[
            make_theater(theater, f"Cine {theater}") for theater in range(1, 17)
        ],
    )
    first_choices = models.recommend_bookings(spark, data_dir).where("choice_no = 1")
    assert collect_sorted_tuples(first_choices, "theater_id", "title") == [
        (n, str(n)) for n in range(1, 17)
    ]
    with Scratch(spark) as scratch:
        title_runs = scratch.keep(
            bookings.aggregate_title_runs(Star.read(spark, data_dir))
        )
        errors = bookings.compute_holdout_errors(title_runs, scratch).first()
    assert errors.pairs > 30 and errors.taste_error < 0.6 * errors.popularity_error


def run_reference_query(name, data_dir):
    return sorted(
        tuple(row.values()) for row in run_sql(build_statement(name), data_dir)
    )


def check_distinct_estimates(pairs):
    assert all(abs(approx - exact) <= max(0.1 * exact, 3) for approx, exact in pairs)
    assert (
        np.mean(
            [abs(approx - exact) <= max(0.05 * exact, 1) for approx, exact in pairs]
        )
        >= 0.95
    )


def test_approx_titles_shown_is_within_tolerance(spark, data_dir):
    approx = collect_sorted_tuples(reports.approx_titles_shown(spark, data_dir))
    exact = run_reference_query("exact_titles_shown", data_dir)
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    check_distinct_estimates([(a[3], b[3]) for a, b in zip(approx, exact)])


def test_approx_feed_profile_is_within_tolerance(spark, data_dir):
    approx = collect_sorted_tuples(quality.approx_feed_profile(spark, data_dir))
    exact = run_reference_query("exact_feed_profile", data_dir)
    assert [row[:4] for row in approx] == [row[:4] for row in exact]
    check_distinct_estimates(
        [(a[i], b[i]) for a, b in zip(approx, exact) for i in (4, 5)]
    )


def test_occupancy_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = {
        (row["city"], row["room_type"]): row["occupancies"]
        for row in run_sql(build_statement("sorted_occupancies"), data_dir)
    }
    approx = collect_sorted_tuples(reports.approx_occupancy_quantiles(spark, data_dir))
    assert [row[:3] for row in approx] == sorted(
        (*key, len(exact[key])) for key in exact
    )
    for city, room_type, count, *estimates in approx:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                exact[city, room_type][min_rank - 1]
                <= estimate
                <= exact[city, room_type][max_rank - 1]
            )
