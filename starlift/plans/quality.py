"""Data quality jobs for the feeds and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlift.operators.inference import nulls_after_conversion
from starlift.quality import audit, constraints, deliveries, profiles
from starlift.reports.star import Star
from starlift.schemas import DIMENSION_TABLES, SALES_CELLS, STAR_TABLES
from starlift.sources.store import TableStore
from starlift.sources.tables import read_feed, read_table, read_tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per delivery and column after cleaning and type conversion."""
    types_df = deliveries.infer_delivery_types(
        read_feed(spark, data_dir, "wide_sales"), SALES_CELLS
    )
    return nulls_after_conversion(types_df, ["source_file"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose column types differ from those of their dataset's first delivery."""
    types_df = deliveries.infer_delivery_types(
        read_feed(spark, data_dir, "wide_sales"), SALES_CELLS
    )
    return deliveries.detect_type_drift(types_df)


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's not-null, type and limit constraints per delivery."""
    return constraints.count_rule_violations(read_feed(spark, data_dir, "wide_sales"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that collide on a primary or unique key."""
    wide_sales_df = read_table(spark, data_dir, "wide_sales")
    return constraints.find_key_collisions(
        wide_sales_df, read_table(spark, data_dir, "keyed_sales")
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine id-keyed rows with orphaned foreign keys, and return the missing dimension ids."""
    feed_df = read_table(spark, data_dir, "keyed_sales")
    dimensions = read_tables(spark, data_dir, DIMENSION_TABLES)
    store = TableStore.fresh(spark, "quarantine")
    store.append(orphan_rows=constraints.find_orphan_rows(feed_df, dimensions))
    return constraints.summarize_missing_ids(store.read("orphan_rows"))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tables for duplicate ids and natural keys, limit violations, orphans and unused members."""
    return audit.audit_star(read_tables(spark, data_dir, STAR_TABLES))


def implausible_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with more tickets than seats, or dated before their film's release."""
    return audit.find_implausible_facts(Star.read(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported revenue against tickets times price for each delivery."""
    return deliveries.reconcile_revenue(read_feed(spark, data_dir, "wide_sales"))


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales resent with a new ticket count or price, which insert-only loads double-count."""
    return deliveries.find_corrections(read_feed(spark, data_dir, "wide_sales"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many months late the sales of each dataset arrive."""
    return deliveries.summarize_lateness(read_feed(spark, data_dir, "wide_sales"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and approximate distinct counts per dataset and column of the raw feed."""
    return profiles.profile_cells(read_feed(spark, data_dir, "wide_sales"), SALES_CELLS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles, theaters and cities that appear in at least 1% of the raw feed's rows."""
    columns = ["titulo_pelicula", "nombre_teatro", "ciudad"]
    return profiles.find_frequent_values(
        read_table(spark, data_dir, "wide_sales"), columns
    )
