"""Imputation of ticket prices that are missing from the feed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    exp,
    isnotnull,
    lit,
    log,
    percentile_approx,
    weekday,
    year,
)

from starlift.functions.ratios import clamp
from starlift.functions.text import folded
from starlift.models import CONVERGENCE_PARAMS
from starlift.sources.store import TableStore
from starlift.warehouse.validation import parse_valid_values
from starlift.workspace import Scratch

# Every tenth line is held out for evaluation.
HOLDOUT_EVERY = 10

# Each feature is hashed into two buckets, so a collision in one of them is harmless.
_NUM_FEATURES = 1 << 13
_FEATURE_SEPARATORS = ("=", ":")


def estimate_prices(feed: DataFrame, store: TableStore) -> DataFrame:
    """Estimate prices for raw sales with a missing price and for the holdout set.

    Price is modeled as a product of room type, city, year and weekday factors. These are fitted to
    the median price of each combination (`tariff`), which is robust to mistyped prices and keeps
    the training set small regardless of feed size. Writes the `estimates` to the store, with an
    `evaluation` table comparing their median absolute error to a room-type median baseline.
    """
    is_train = isnotnull("price") & (col("line_no") % HOLDOUT_EVERY != 0)
    with Scratch(store.spark) as scratch:
        sales = scratch.keep(_with_price_features(feed))
        train_df = sales.filter(is_train)
        examples = scratch.keep(
            train_df.groupBy("tariff").agg(
                log(_approx_median(col("price"))).alias("label"),
                count("*").alias("sales"),
            )
        )
        if examples.isEmpty():
            scored_df = sales.limit(0).withColumn("prediction", lit(0.0))
        else:
            scored_df = _fit_price_model(examples).transform(sales.filter(~is_train))
        estimated_price = clamp(exp("prediction"), 0.01, 1e8).alias("estimated_price")
        store.replace(
            estimates=scored_df.select(*sales.drop("tariff").columns, estimated_price)
        )
        store.replace(evaluation=_compute_errors(store.read("estimates"), train_df))
    return store.read("estimates").drop("room_type")


def _with_price_features(feed: DataFrame) -> DataFrame:
    required_columns = ["city", "room_type", "show_date"]
    features = {
        "room": col("room_type"),
        "city": folded("city"),
        "year": year("show_date"),
        "weekday": weekday("show_date"),
    }
    feature_terms = array(
        *(
            concat_ws(sep, lit(name), features[name])
            for name in features
            for sep in _FEATURE_SEPARATORS
        )
    )
    return (
        parse_valid_values(
            feed, [*required_columns, "price"], ["source_file", "line_no"]
        )
        .dropna(subset=required_columns)
        .select(
            "source_file",
            "line_no",
            "price",
            "room_type",
            feature_terms.alias("tariff"),
        )
    )


def _fit_price_model(examples: DataFrame) -> PipelineModel:
    hasher = HashingTF(
        inputCol="tariff", outputCol="features", numFeatures=_NUM_FEATURES
    )
    # Use Huber loss because the median of a rare tariff can still be a mistyped price.
    regression = LinearRegression(
        loss="huber", weightCol="sales", regParam=1e-6, **CONVERGENCE_PARAMS
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def _compute_errors(estimates: DataFrame, train_df: DataFrame) -> DataFrame:
    price = col("price")
    baseline_df = train_df.groupBy("room_type").agg(
        _approx_median(price).alias("guess")
    )
    # Safe to broadcast: room types are already validated, so there are at most four rows.
    return estimates.join(broadcast(baseline_df), "room_type", "left").agg(
        _approx_median(F.abs(col("estimated_price") - price)).alias("model_error"),
        _approx_median(F.abs(col("guess") - price)).alias("baseline_error"),
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value.cast("double"), 0.5)
