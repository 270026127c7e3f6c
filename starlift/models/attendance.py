"""Occupancy prediction for planned showings.

Both models are linear in the features known at scheduling time: the theater and its weekday
pattern, the month, the week of the film's run, its genre and the room type. The title is excluded
because nearly all future showings are of films absent from the training data.

Showings with identical features are aggregated into one weighted example. The fact table is thus
scanned once, and the cost of an optimizer iteration is bounded by the distinct feature combinations.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, expr, floor

from starlift.functions.ratios import clamp, ratio
from starlift.models import CONVERGENCE_PARAMS
from starlift.reports import goals
from starlift.reports.star import Star, sum_by
from starlift.sources.store import TableStore
from starlift.sources.tables import empty_dataframe, repartition_small_scan
from starlift.workspace import Scratch

_FEATURES = {
    "venue": "theater_id",
    "weekday": "weekday(show_date)",
    "venue_weekday": "concat_ws('/', theater_id, weekday(show_date))",
    "month": "month(show_date)",
    "week_of_run": "least(greatest(floor(datediff(show_date, release_date) / 7), -1), 12)",
    "genre": "genre",
    "room_type": "room_type",
}

# Feature hashing fixes the model size, and unseen values almost always get a zero coefficient.
_NUM_FEATURES = 1 << 15

# Regularization: coefficients are shrunk as if this many extra showings had shown no effect.
_PRIOR_SHOWINGS = 4
_ESTIMATOR_PARAMS = {
    "weightCol": "showings",
    "standardization": False,
    **CONVERGENCE_PARAMS,
}

# Probabilities are ranked within this many bins to avoid sorting them all in a single task.
_NUM_PROBABILITY_BINS = 1000


def predict_tickets(star: Star, holdout_start: date, store: TableStore) -> DataFrame:
    """Train on showings before `holdout_start` and predict ticket sales for the rest.

    `baseline_tickets` applies the overall training occupancy to every room. Writes the model, the
    `predictions` and an `evaluation` table (model and baseline mean absolute error) to the store.
    """
    train_df, holdout_df = _split_train_holdout(star, holdout_start)
    seats = col("seats")
    train_df = train_df.withColumn("filled", clamp(ratio(col("tickets"), seats), 0, 1))
    with Scratch(store.spark) as scratch:
        sum_columns = ["showings", "tickets", "seats", "filled"]
        examples = scratch.keep(sum_by(train_df, list(_FEATURES), sum_columns))
        occupancy_expr = ratio(F.sum("tickets"), F.sum(seats))
        n_showings, occupancy = examples.agg(F.sum("showings"), occupancy_expr).first()
        if not n_showings:
            schema = "sale_id bigint, tickets int, baseline_tickets double"
            return empty_dataframe(store.spark, f"{schema}, predicted_tickets double")
        regression = LinearRegression(
            regParam=_PRIOR_SHOWINGS / n_showings, **_ESTIMATOR_PARAMS
        )
        model = _fit_and_save(
            regression, examples.withColumn("label", expr("filled / showings")), store
        )
    store.replace(
        predictions=model.transform(_hash_features(holdout_df)).select(
            "sale_id",
            "tickets",
            (seats * occupancy).alias("baseline_tickets"),
            (seats * clamp(col("prediction"), 0, 1)).alias("predicted_tickets"),
        )
    )
    mae_exprs = (
        avg(F.abs(col(f"{prefix}_tickets") - col("tickets"))).alias(f"{prefix}_error")
        for prefix in ("predicted", "baseline")
    )
    store.replace(evaluation=store.read("predictions").agg(*mae_exprs))
    return store.read("predictions")


def predict_goal(star: Star, holdout_start: date, store: TableStore) -> DataFrame:
    """Predict the probability of meeting the occupancy goal for showings from `holdout_start` on.

    Trains on earlier showings. Writes the model, the `predictions` and an `evaluation` table to the
    store. The metrics are ROC AUC, mean predicted probability and the fraction that met the goal.
    """
    train_df, holdout_df = _split_train_holdout(star, holdout_start)
    goal_met = col("tickets") * 100.0 >= col("seats") * float(goals.OCCUPANCY.target)
    train_df = train_df.withColumn("label", goal_met.cast("double"))
    with Scratch(store.spark) as scratch:
        examples = scratch.keep(sum_by(train_df, [*_FEATURES, "label"], ["showings"]))
        if not (n_showings := examples.agg(F.sum("showings")).first()[0]):
            schema = "sale_id bigint, goal_met boolean, goal_chance double"
            return empty_dataframe(store.spark, schema)
        # Divide by 4 because logistic loss has a quarter of the curvature of squared loss.
        classifier = LogisticRegression(
            regParam=_PRIOR_SHOWINGS / 4 / n_showings, **_ESTIMATOR_PARAMS
        )
        scored_df = _fit_and_save(classifier, examples, store).transform(
            _hash_features(holdout_df)
        )
    probability = (1 - vector_to_array("probability")[0]).alias("goal_chance")
    store.replace(
        predictions=scored_df.select("sale_id", goal_met.alias("goal_met"), probability)
    )
    store.replace(evaluation=_evaluate_classifier(store.read("predictions")))
    return store.read("predictions")


def _split_train_holdout(
    star: Star, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    showings = star.showings(
        "show_date", "release_date", "genre", "city", "seats", "room_type"
    )
    showings = showings.withColumns(
        {name: expr(sql_expr).cast("string") for name, sql_expr in _FEATURES.items()}
    )
    is_train = col("show_date") < holdout_start
    return showings.filter(is_train), showings.filter(~is_train)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=list(_FEATURES), outputCol="features")
    return hasher.setNumFeatures(_NUM_FEATURES).transform(df)


def _fit_and_save(
    estimator: Estimator, examples: DataFrame, store: TableStore
) -> Model:
    """Fit a model, save it under `models/` in the store and return the reloaded copy.

    Also writes the `loss` at each optimizer `step` to the `fitting` table.
    """
    model = estimator.fit(_hash_features(repartition_small_scan(examples)))
    losses = model.summary.objectiveHistory
    loss_history = pa.table({"step": range(len(losses)), "loss": losses})
    store.replace(fitting=store.spark.createDataFrame(loss_history).coalesce(1))
    path = f"{store.root}/models/{type(model).__name__}-{uuid4().hex}"
    model.save(path)
    return type(model).load(path)


def _evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute calibration and exact ROC AUC (share of positive-negative pairs ranked correctly)."""
    positives = col("met")
    negatives = col("missed")
    score_counts = (
        predictions.groupBy(col("goal_chance").alias("chance"))
        .agg(
            count_if("goal_met").alias("met"),
            count_if(~col("goal_met")).alias("missed"),
        )
        .withColumn("range", floor(col("chance") * _NUM_PROBABILITY_BINS))
    )
    bins = score_counts.groupBy("range").agg(F.sum(negatives).alias("missed"))
    bins = bins.withColumn(
        "below", F.sum(negatives).over(Window.orderBy("range")) - negatives
    )
    below_in_bin = (
        F.sum(negatives).over(Window.partitionBy("range").orderBy("chance"))
        - negatives / 2
    )
    ranked_df = score_counts.join(broadcast(bins.drop("missed")), "range")
    return ranked_df.withColumn("outranked", col("below") + below_in_bin).agg(
        ratio(
            F.sum(positives * col("outranked")),
            F.sum(positives) * 1.0 * F.sum(negatives),
        ).alias("area_under_roc"),
        ratio(
            F.sum(col("chance") * (positives + negatives)), F.sum(positives + negatives)
        ).alias("mean_chance"),
        ratio(F.sum(positives), F.sum(positives + negatives)).alias("share_met"),
    )
