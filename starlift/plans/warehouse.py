"""Jobs that load feeds into the star schema, using the stored tables as a read-only baseline."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, isnull, lit

from starlift.functions.text import folded
from starlift.operators.joins import lookup_join, materialize_for_broadcast
from starlift.reports import goals, kpis
from starlift.reports.star import BASE_MEASURES, Star, sum_by, total_of
from starlift.schemas import (
    AUDIT_COLUMNS,
    FACT_NATURAL_KEY,
    FACTS,
    FEED_IDS,
    MEMBER_IDS,
    STAR_TABLES,
)
from starlift.sources.store import TableStore
from starlift.sources.tables import read_feed, read_table, read_tables
from starlift.warehouse.corrections import current_facts, find_superseded_facts
from starlift.warehouse.dimensions import (
    DATE,
    FILM,
    NATURAL_KEY_COLUMNS,
    ROOM,
    ROOM_TYPE,
    THEATER,
    Dimension,
)
from starlift.warehouse.feeds import FeedStaging, typed_keyed_sales, typed_wide_sales
from starlift.warehouse.keyed import load_keyed_sales
from starlift.warehouse.rules import RULES
from starlift.warehouse.staged import sync_staging
from starlift.warehouse.sync import (
    DELIVERY_AUDIT,
    load_dimension,
    match_stored,
    sync_feed,
    sync_sales,
)
from starlift.warehouse.tables import Warehouse
from starlift.warehouse.validation import (
    can_sync,
    flag_unknown_theaters,
    validate_sales,
)
from starlift.workspace import Scratch, materialize


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the main feed twice and report the rows added per table by the sync and its replay."""
    warehouse = _adopt_warehouse(spark, data_dir)
    tables_before = warehouse.tables()
    feed = read_feed(spark, data_dir, "wide_sales")
    rows_added = replay_added = dict.fromkeys(STAR_TABLES, 0)
    if can_sync(feed.columns):
        with Scratch(spark) as scratch:
            sales = scratch.keep(validate_sales(feed))
            rows_added = sync_sales(warehouse, sales)
            replay_added = sync_sales(warehouse, sales)

    tagged_dfs = (
        df.select(lit(name).alias("table_name"), lit(is_after).alias("is_after"))
        for is_after, tables in ((False, tables_before), (True, warehouse.tables()))
        for name, df in tables.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name")
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )
    )
    changes = pa.Table.from_pylist(
        [
            {
                "table_name": name,
                "rows_added": rows_added[name],
                "replay_added": replay_added[name],
            }
            for name in STAR_TABLES
        ]
    )
    return (
        spark.createDataFrame(changes)
        .join(counts, "table_name", "left")
        .select("table_name", "rows_before", "rows_added", "rows_after", "replay_added")
        .fillna(0)
    )


def sync_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the main feed by delivery and return an audit that accounts for every row."""
    warehouse = _adopt_warehouse(spark, data_dir)
    deliveries = (
        read_table(spark, data_dir, "wide_sales").select("source_file").distinct()
    )
    sync_feed(
        warehouse, read_feed(spark, data_dir, "wide_sales"), deliveries=deliveries
    )
    return warehouse.store.read(DELIVERY_AUDIT)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the main feed alone and summarize it by year and room type."""
    warehouse = Warehouse.reset(TableStore.fresh(spark, "warehouse"))
    sync_feed(warehouse, read_feed(spark, data_dir, "wide_sales"))
    dimensions = {"films": FILM, "theaters": THEATER, "rooms": ROOM, "dates": DATE}
    return (
        Star.of(warehouse.tables())
        .showings("show_year", "room_type")
        .groupBy("show_year", "room_type_id", "room_type")
        .agg(
            *map(total_of, ["showings", "tickets", "revenue"]),
            *(
                count_distinct(dim.id_column).alias(name)
                for name, dim in dimensions.items()
            ),
        )
    )


def feed_to_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed and report which cities meet the occupancy goal in each year."""
    warehouse = _adopt_warehouse(spark, data_dir)
    sync_feed(warehouse, read_feed(spark, data_dir, "wide_sales"))
    city_totals = Star.of(warehouse.tables()).totals(["city", "show_year"])
    keyed_totals = city_totals.withColumn("city_key", folded("city"))
    return (
        sum_by(keyed_totals, ["city_key", "show_year"], BASE_MEASURES)
        .withColumn("occupancy_pct", kpis.occupancy_pct())
        .withColumns(goals.OCCUPANCY.verdict("occupancy_pct"))
        .drop("status")
    )


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the main feed and return the new rows."""
    return _load_new_members(spark, data_dir, DATE)


def dim_film_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new films from the main feed and return them with their surrogate keys."""
    return _load_new_members(spark, data_dir, FILM)


def dim_theater_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return new theaters from the main feed. Existing theaters keep their zone."""
    return _load_new_members(spark, data_dir, THEATER)


def dim_room_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return new combinations of title, room number and capacity from the main feed."""
    return _load_new_members(spark, data_dir, ROOM)


def dim_room_type_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed's room types into an empty warehouse and return them with fixed ids."""
    warehouse = Warehouse.reset(TableStore.fresh(spark, "warehouse"))
    load_dimension(warehouse, ROOM_TYPE, read_table(spark, data_dir, "wide_sales"))
    return warehouse.table(ROOM_TYPE.table)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed and return the new facts with their source line and dimension keys."""
    warehouse = _adopt_warehouse(spark, data_dir, copy=[FACTS])
    sync_feed(warehouse, read_feed(spark, data_dir, "wide_sales"))
    star = Star.of({**warehouse.tables(), FACTS: warehouse.loaded_rows(FACTS)})
    # Look up attributes per distinct (film, room) pair so the facts are shuffled only once.
    join_keys = [FILM.id_column, ROOM.id_column]
    lookup = star.over(
        materialize_for_broadcast(star.facts.select(join_keys).distinct())
    ).showings("title", "seats")
    enriched_star = star.over(lookup_join(star.facts, lookup, join_keys, "inner"))
    return enriched_star.showings("theater", "city").select(
        "source_file",
        "line_no",
        "sale_id",
        *MEMBER_IDS,
        *(
            folded(column).alias(f"{column}_key")
            for column in ("title", "theater", "city")
        ),
        col("seats").alias("capacity"),
        "tickets",
        "price",
        "revenue",
        "loaded_at",
    )


def keyed_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the id-keyed feed, enforcing warehouse constraints, and return the new facts."""
    warehouse = _adopt_warehouse(spark, data_dir, copy=[FACTS])
    load_keyed_sales(warehouse, read_table(spark, data_dir, "keyed_sales"))
    return warehouse.loaded_rows(FACTS).select(
        "source_file", "sale_id", *FACT_NATURAL_KEY, "revenue"
    )


def star_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows that match all five dimensions, with the matching stored fact id, if any."""
    return _match_feed_to_star(spark, data_dir).select(
        "source_file", "line_no", *MEMBER_IDS, "stored_sale_id"
    )


def superseded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the facts superseded by a later load or a new sale in the main feed."""
    incoming = _match_feed_to_star(spark, data_dir).filter(
        isnull("stored_sale_id") & isnotnull("revenue")
    )
    store = TableStore.fresh(spark, "corrections")
    store.replace(
        superseded_facts=find_superseded_facts(
            read_table(spark, data_dir, FACTS), incoming
        )
    )
    return store.read("superseded_facts")


def restated_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate showings, tickets and revenue by city and year, excluding `superseded_facts`."""
    star = Star.read(spark, data_dir)
    restated = star.over(current_facts(star.facts, superseded_facts(spark, data_dir)))
    return restated.totals(["city", "show_year"], ["showings", "tickets", "revenue"])


def sync_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two feeds under separate prefixes, then sync twice from the staging tables."""
    staging = TableStore.fresh(spark, "staging")
    wide_sales = typed_wide_sales(read_feed(spark, data_dir, "wide_sales"))
    keyed_sales = typed_keyed_sales(read_table(spark, data_dir, "keyed_sales"))
    FeedStaging(staging, "wide_sales", prefix="raw_").append(wide_sales)
    FeedStaging(staging, "keyed_sales", prefix="ids_").append(
        keyed_sales, key=list(FEED_IDS)
    )

    warehouse = _adopt_warehouse(spark, data_dir)
    first_run, replay = (
        sync_staging(warehouse, TableStore(spark, staging.root)) for _ in range(2)
    )
    replay = replay.select("staging_table", col("facts_added").alias("replay_added"))
    return first_run.join(replay, "staging_table")


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the main feed into accepted and quarantined rows and return each rejection reason."""
    store = TableStore.fresh(spark, "quarantine")
    lineage_cols = ["source_file", "line_no"]
    value_cols = [*RULES, "revenue"]
    is_rejected = isnotnull("reason")
    with Scratch(spark) as scratch:
        sales = validate_sales(read_feed(spark, data_dir, "wide_sales"))
        sales = scratch.keep(
            sales.select(
                *lineage_cols, *value_cols, *THEATER.identity, "reason", "cells"
            )
        )
        validated = flag_unknown_theaters(
            sales, read_table(spark, data_dir, "dim_theater")
        )
        store.append(
            quarantine=validated.filter(is_rejected).select(
                *lineage_cols, "reason", "cells.*"
            ),
            accepted=validated.filter(~is_rejected).select(*lineage_cols, *value_cols),
        )
    return store.read("quarantine").select(*lineage_cols, "reason")


def _match_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = validate_sales(read_feed(spark, data_dir, "wide_sales"))
    measure_cols = ("tickets", "price", "revenue")
    projected = sales.select(
        "source_file", "line_no", *measure_cols, *NATURAL_KEY_COLUMNS
    )
    return match_stored(
        materialize(projected, "sales"), read_tables(spark, data_dir, STAR_TABLES)
    )


def _adopt_warehouse(
    spark: SparkSession, data_dir: str, copy: Collection[str] = ()
) -> Warehouse:
    return Warehouse.adopt(TableStore.fresh(spark, "warehouse"), data_dir, copy)


def _load_new_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = _adopt_warehouse(spark, data_dir, copy=[dimension.table])
    load_dimension(warehouse, dimension, read_table(spark, data_dir, "wide_sales"))
    return warehouse.loaded_rows(dimension.table).drop("source_file", *AUDIT_COLUMNS)
