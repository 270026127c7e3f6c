"""Jobs that clean the three sales feeds, look up their dimension ids and stage them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from starlift.landing.staging import KEY_SETS
from starlift.operators import cleaning
from starlift.operators.incremental import count_filtered_rows
from starlift.quality.profiles import with_cleaning_changes
from starlift.schemas import DIMENSION_TABLES, FEED_IDS, SALES_CELLS
from starlift.sources.store import TableStore
from starlift.sources.tables import read_feed, read_table, read_tables
from starlift.warehouse.feeds import (
    FeedStaging,
    typed_keyed_sales,
    typed_named_sales,
    typed_wide_sales,
)
from starlift.warehouse.lookups import resolve_ids
from starlift.warehouse.validation import can_sync
from starlift.workspace import Scratch, load_time


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main feed with its strings cleaned, and return every cell that changed."""
    store = TableStore.fresh(spark, "cleaned-feed")
    store.append(
        cleaned=with_cleaning_changes(
            read_feed(spark, data_dir, "wide_sales"), SALES_CELLS
        )
    )
    return store.read("cleaned").select("source_file", "line_no", inline("changes"))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows from the id-keyed feed, and write the number removed per delivery."""
    feed_df = read_table(spark, data_dir, "keyed_sales")
    non_empty_df = cleaning.drop_empty_rows(
        feed_df, feed_df.drop("source_file", "received_at").columns
    )
    TableStore.fresh(spark, "empty-rows").append(
        removed_rows=count_filtered_rows(feed_df, non_empty_df)
    )
    return non_empty_df


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main feed without exact duplicates within a file, and list the retained rows."""
    feed_df = read_feed(spark, data_dir, "wide_sales")
    store = TableStore.fresh(spark, "repeated-rows")
    store.append(
        kept=cleaning.drop_repeated_rows(
            feed_df, ["source_file", *SALES_CELLS], "line_no"
        )
    )
    deduplicated_df = store.read("kept")
    store.append(
        removed_rows=count_filtered_rows(
            read_table(spark, data_dir, "wide_sales"), deduplicated_df
        )
    )
    return deduplicated_df.select("source_file", "line_no", "copies")


def auto_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the main feed, inferring column types instead of using a declared schema."""
    return (
        read_feed(spark, data_dir, "wide_sales")
        .transform(cleaning.normalize_headers)
        .transform(cleaning.drop_repeated_columns)
        .transform(cleaning.apply_inferred_types, SALES_CELLS)
        .transform(cleaning.with_lineage, "source_file", load_time())
    )


def stage_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the main feed's columns, append it to staging and return the staged rows."""
    staging = FeedStaging(TableStore.fresh(spark, "staging"), "wide_sales")
    staging.append(typed_wide_sales(read_feed(spark, data_dir, "wide_sales")))
    return staging.rows()


def stage_keyed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage id-keyed rows whose five-id key is not in an earlier delivery of the same dataset."""
    feed_df = read_table(spark, data_dir, "keyed_sales")
    staging = FeedStaging(TableStore.fresh(spark, "staging"), "keyed_sales")
    staging.append(typed_keyed_sales(feed_df), key=list(FEED_IDS))
    can_sync(feed_df.columns)
    return staging.rows()


def stage_named_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the five dimension ids for the name-keyed feed, and stage rows with a new key."""
    feed_df = typed_named_sales(read_feed(spark, data_dir, "named_sales"))
    resolved_df = resolve_ids(feed_df, read_tables(spark, data_dir, DIMENSION_TABLES))
    staging = FeedStaging(TableStore.fresh(spark, "staging"), "named_sales")
    with Scratch(spark) as scratch:
        keyed_df = scratch.keep(
            resolved_df.select(*feed_df.drop(*FEED_IDS).columns, *FEED_IDS)
        )
        staging.append(keyed_df, key=list(FEED_IDS))
    return staging.rows()


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name-keyed rows whose natural key is not in an earlier delivery of the same dataset."""
    feed_df = typed_named_sales(read_feed(spark, data_dir, "named_sales")).drop(
        "id_fecha"
    )
    staging = FeedStaging(TableStore.fresh(spark, "staging"), "named_sales")
    with Scratch(spark) as scratch:
        staging.append(scratch.keep(feed_df), key=KEY_SETS[2])
    return staging.rows().select(feed_df.columns)


def resolve_keys_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name-keyed sales with every combination of matching ids to show ambiguous lookups."""
    feed_df = typed_named_sales(read_feed(spark, data_dir, "named_sales"))
    dimensions = read_tables(spark, data_dir, DIMENSION_TABLES)
    return resolve_ids(feed_df, dimensions, all_matches=True).select(
        "source_file",
        "titulo",
        "nombre_teatro",
        "ciudad",
        "numero_sala",
        "boletos_vendidos",
        *FEED_IDS,
    )


def resolve_keys_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve theater and room ids for name-keyed sales using only theater name and room number."""
    feed_df = read_table(spark, data_dir, "named_sales").select(
        "source_file", "nombre_teatro", "numero_sala", "boletos_vendidos"
    )
    dimensions = read_tables(spark, data_dir, ["dim_theater", "dim_room"])
    return resolve_ids(cleaning.clean_strings(feed_df, ["nombre_teatro"]), dimensions)
