"""Streaming reports. None uses a watermark, because sales arriving months late must still count."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
)

from starlift.functions.ratios import percent
from starlift.functions.text import dataset_of
from starlift.reports import goals, kpis
from starlift.reports.star import BASE_MEASURES, Star, sum_by
from starlift.schemas import FACTS
from starlift.sources.store import TableStore
from starlift.streaming.base import StreamJob, UpsertTable
from starlift.warehouse.rules import RULES
from starlift.warehouse.validation import all_blank, parse_valid_values


class DailyOccupancy(StreamJob):
    """Compute daily occupancy and its status color for each city from a stream of facts.

    State is kept in the output table, and each micro-batch is aggregated as a static DataFrame.
    This lets a large room dimension be joined after pre-aggregation, which a stream-static join
    could not do.
    """

    name = "daily_occupancy"

    def __init__(self, store: TableStore, dimensions: Mapping[str, DataFrame]):
        super().__init__(store)
        self.dimensions = dimensions
        self.table = UpsertTable(store, self.name, ["city", "show_date"])

    def commit(self, batch_df: DataFrame, label: str) -> None:
        key_columns = self.table.key
        totals = Star.of({**self.dimensions, FACTS: batch_df}).totals(key_columns)
        if self.store.has_rows(self.name):
            existing_df = (
                self.table.read().select(totals.columns).withColumn("touched", lit(0))
            )
            combined_df = totals.withColumn("touched", lit(1)).unionByName(existing_df)
            merged_totals = sum_by(
                combined_df, key_columns, [*BASE_MEASURES, "touched"]
            )
            totals = merged_totals.filter(col("touched") > 0).drop("touched")
        occupancy_df = totals.withColumn(
            "occupancy_pct", kpis.occupancy_pct()
        ).withColumn("color", goals.OCCUPANCY.color(col("occupancy_pct")))
        with self.store.transaction(label) as txn:
            self.table.update(txn, occupancy_df)

    def read(self) -> DataFrame:
        """Return the occupancy for all days processed so far."""
        return self.table.read()


class FilmRanking(StreamJob):
    """Rank the titles with the `top` highest ticket totals per month from a stream of facts.

    Spark keeps a running total per month and film. Each micro-batch re-ranks the affected months.
    """

    name = "film_ranking"
    output_mode = "update"

    def __init__(
        self, store: TableStore, dimensions: Mapping[str, DataFrame], top: int = 10
    ):
        super().__init__(store)
        self.dimensions = dimensions
        self.top = top
        self.totals = UpsertTable(store, "film_totals", ["month_start", "film_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        month_start = trunc("show_date", "month").alias("month_start")
        facts = stream_df.join(
            self.dimensions["dim_date"].select("date_id", month_start), "date_id"
        )
        return sum_by(facts, self.totals.key, ["tickets"])

    def commit(self, batch_df: DataFrame, label: str) -> None:
        with self.store.transaction(label) as txn:
            # Safe to broadcast: at most one row per calendar month.
            months = broadcast(
                self.totals.update(txn, batch_df).select("month_start").distinct()
            )
            film_totals = self.totals.read(txn).join(months, "month_start", "left_semi")
            ranked_df = kpis.rank_members(
                Star(film_totals, self.dimensions), "title", ["month_start"]
            )
            top_films = ranked_df.filter(col("ticket_rank") <= self.top)
            if self.store.has_rows(self.name):
                top_films = top_films.unionByName(
                    self.read().join(months, "month_start", "left_anti")
                )
            txn.write(self.name, top_films, replace=True)

    def read(self) -> DataFrame:
        """Return the most recently published ranking."""
        return self.store.read(self.name)


class FeedQuality(StreamJob):
    """Count blank and invalid rows per dataset and arrival date from a stream of raw sales."""

    name = "feed_quality"
    output_mode = "update"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.table = UpsertTable(store, self.name, ["dataset", "received_date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        passthrough_columns = [
            dataset_of("source_file").alias("dataset"),
            to_date("received_at").alias("received_date"),
            all_blank().alias("blank"),
        ]
        metric_columns = {
            "bad_tickets": "tickets",
            "bad_prices": "price",
            "bad_dates": "show_date",
        }
        is_complete = reduce(operator.and_, map(isnotnull, RULES))
        row_count = count(lit(1))
        return (
            parse_valid_values(stream_df, list(RULES), passthrough_columns)
            .groupBy(self.table.key)
            .agg(
                row_count.alias("row_count"),
                count_if("blank").alias("blank_rows"),
                *(
                    count_if(~col("blank") & isnull(column)).alias(metric)
                    for metric, column in metric_columns.items()
                ),
                percent(count_if(is_complete), row_count).alias("complete_pct"),
            )
        )

    def commit(self, batch_df: DataFrame, label: str) -> None:
        with self.store.transaction(label) as txn:
            self.table.update(txn, batch_df)

    def read(self) -> DataFrame:
        """Return the data quality metrics accumulated so far."""
        return self.table.read()
