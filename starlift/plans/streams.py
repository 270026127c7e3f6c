"""Jobs that replay historical data through the streams, stopping and resuming between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starlift.landing.load import Load
from starlift.operators.ranges import split_into_ranges
from starlift.reports.star import Star
from starlift.schemas import DIMENSION_TABLES, FACT_NATURAL_KEY, FACTS
from starlift.sources.drop_folder import DropFolder
from starlift.sources.store import TableStore
from starlift.sources.tables import read_feed, read_table, read_tables
from starlift.streaming.loads import FolderStream, NewKeysStream, SalesStream
from starlift.streaming.monitors import DailyOccupancy, FeedQuality, FilmRanking
from starlift.streaming.replay import replay
from starlift.warehouse.tables import Warehouse
from starlift.workspace import new_temp_path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing files to the drop folder in batches, ingest each and return the file audit."""
    folder = DropFolder(spark, new_temp_path(spark, "drop"))
    warehouse = Warehouse.adopt(TableStore.fresh(spark, "warehouse"), data_dir)
    job = FolderStream(Load(folder, warehouse))
    for batch in split_into_ranges(
        read_feed(spark, data_dir, "landing_files"), "file_path"
    ):
        folder.fill(batch)
        job.catch_up(job.arrivals())
    return job.audit()


def stream_sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main feed into the star schema and aggregate new facts by day and room type.

    Duplicate sales are only loaded if they share a batch, so the sums use deduplicated facts.
    """
    warehouse = Warehouse.adopt(TableStore.fresh(spark, "warehouse"), data_dir)
    replay(
        read_feed(spark, data_dir, "wide_sales"), "received_at", SalesStream(warehouse)
    )
    deduped = (
        warehouse.loaded_rows(FACTS)
        .groupBy(*FACT_NATURAL_KEY, "revenue")
        .agg(count(lit(1)).alias("facts"), lit(1).alias("distinct_facts"))
    )
    measures = ["distinct_facts", "tickets", "revenue", "facts"]
    return (
        Star.of(warehouse.tables())
        .over(deduped)
        .totals(["show_date", "room_type"], measures)
    )


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the id-keyed feed into staging and return the audit for each delivery."""
    job = NewKeysStream(TableStore.fresh(spark, "staging"))
    replay(read_table(spark, data_dir, "keyed_sales"), "source_file", job)
    return job.audit()


def stream_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all facts in load order and return daily occupancy by city."""
    dimensions = read_tables(spark, data_dir, DIMENSION_TABLES)
    job = DailyOccupancy(TableStore.fresh(spark, "live-report"), dimensions)
    replay(read_table(spark, data_dir, FACTS), "loaded_at", job)
    return job.read()


def stream_film_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all facts in load order and return the top ten titles per month."""
    dimensions = read_tables(spark, data_dir, DIMENSION_TABLES)
    job = FilmRanking(TableStore.fresh(spark, "live-report"), dimensions)
    replay(read_table(spark, data_dir, FACTS), "loaded_at", job)
    return job.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the main feed and count blank and invalid rows by dataset and arrival date."""
    job = FeedQuality(TableStore.fresh(spark, "live-report"))
    replay(read_feed(spark, data_dir, "wide_sales"), "received_at", job)
    return job.read()
