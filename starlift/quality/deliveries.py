"""Check main feed deliveries for type drift, revenue mismatches, corrections and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from starlift.functions.cells import money, whole
from starlift.functions.ratios import percent
from starlift.functions.text import dataset_of
from starlift.operators.cleaning import clean_strings
from starlift.operators.inference import infer_types, unpivot_cells
from starlift.reports.star import MONEY
from starlift.warehouse.rules import revenue_of
from starlift.warehouse.validation import parse_valid_values


def infer_delivery_types(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer column types separately for each delivery."""
    return infer_types(unpivot_cells(feed, ["source_file"], columns), ["source_file"])


def detect_type_drift(inferred_types: DataFrame) -> DataFrame:
    """Return columns whose type differs from the first delivery of their dataset.

    Expects the output of `infer_delivery_types`.
    """
    # The window holds one row per delivery, not per sale.
    window = Window.partitionBy("dataset", "column_name").orderBy("source_file")
    return (
        inferred_types.withColumn("dataset", dataset_of("source_file"))
        .select(
            "source_file",
            "column_name",
            "dataset",
            first("source_file").over(window).alias("first_file"),
            first("inferred_type").over(window).alias("staged_type"),
            col("inferred_type").alias("delivered_type"),
        )
        .filter(col("staged_type") != col("delivered_type"))
    )


def reconcile_revenue(feed: DataFrame) -> DataFrame:
    """Compare the sender's reported revenue with tickets times price for each delivery."""
    cleaned_feed = clean_strings(feed, ["ingreso_total_cop"])
    extra_cols = ["source_file", money("ingreso_total_cop").alias("supplied")]
    sales = parse_valid_values(
        cleaned_feed, ["tickets", "price"], extra_cols
    ).withColumn("computed", revenue_of(col("tickets"), col("price")))
    is_comparable = isnotnull("computed") & isnotnull("supplied")
    revenue_sums = (
        F.sum(when(is_comparable, col(name)).otherwise(0))
        .cast(MONEY)
        .alias(f"{name}_revenue")
        for name in ("computed", "supplied")
    )
    return (
        sales.groupBy("source_file")
        .agg(
            count("computed").alias("priced_rows"),
            count_if(is_comparable).alias("compared_rows"),
            count_if(col("computed") != col("supplied")).alias("mismatched_rows"),
            *revenue_sums,
        )
        .withColumn(
            "revenue_gap", expr("supplied_revenue - computed_revenue").cast(MONEY)
        )
    )


def find_corrections(feed: DataFrame) -> DataFrame:
    """Return sales with multiple versions and the total revenue of their superseded versions."""
    extra_cols = ["source_file", "line_no", whole("id_fact").alias("id_fact")]
    versions = (
        parse_valid_values(
            clean_strings(feed, ["id_fact"]), ["tickets", "price"], extra_cols
        )
        .withColumn("revenue", revenue_of(col("tickets"), col("price")))
        .dropna(subset=["id_fact", "revenue"])
        .withColumn("dataset", dataset_of("source_file"))
        .groupBy("dataset", "id_fact", "tickets", "price", "revenue")
        .agg(F.max(struct("source_file", "line_no")).alias("sent"))
    )
    return (
        versions.groupBy("dataset", "id_fact")
        .agg(
            count(lit(1)).alias("versions"),
            F.max(struct("sent", "tickets", "price", "revenue")).alias("latest"),
            F.sum("revenue").alias("revenue"),
        )
        .filter(col("versions") > 1)
        .select(
            "dataset",
            "id_fact",
            "versions",
            col("latest.sent.source_file").alias("latest_file"),
            col("latest.tickets").alias("latest_tickets"),
            col("latest.price").alias("latest_price"),
            (col("revenue") - col("latest.revenue"))
            .cast(MONEY)
            .alias("superseded_revenue"),
        )
    )


def summarize_lateness(feed: DataFrame) -> DataFrame:
    """Count sales by dataset and calendar months from showing to arrival, with cumulative share."""
    months_late = months_between(
        trunc("received_at", "month"), trunc("show_date", "month")
    )
    file_totals = (
        parse_valid_values(
            feed, ["show_date", "tickets"], ["source_file", "received_at"]
        )
        .dropna(subset="show_date")
        .groupBy("source_file", months_late.cast("int").alias("months_late"))
        .agg(count(lit(1)).alias("row_count"), F.sum("tickets").alias("tickets"))
    )
    window = Window.partitionBy("dataset")
    row_count = F.sum("row_count")
    return (
        file_totals.groupBy(dataset_of("source_file").alias("dataset"), "months_late")
        .agg(
            row_count.alias("row_count"),
            coalesce(F.sum("tickets"), lit(0)).alias("tickets"),
        )
        .withColumn(
            "arrived_pct",
            percent(
                row_count.over(window.orderBy("months_late")), row_count.over(window)
            ),
        )
    )
