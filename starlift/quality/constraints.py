"""Validate incoming feeds against the warehouse's row-level rules, unique keys and foreign keys."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)

from starlift.functions.text import cleaned, folded
from starlift.operators.cleaning import with_pushdown_barrier
from starlift.operators.inference import unpivot_cells
from starlift.schemas import FEED_IDS, ID_COLUMNS
from starlift.warehouse.dimensions import DATE, THEATER
from starlift.warehouse.keyed import with_known_ids
from starlift.warehouse.rules import REQUIRED_CELLS, RULES, revenue_of
from starlift.warehouse.validation import parse_valid_values


def count_rule_violations(feed: DataFrame) -> DataFrame:
    """Return `bad_rows` and their `first_line` per delivery, required column and rule.

    Each value counts toward the first rule it fails: `missing`, `malformed` or `limit`. Titles are
    checked against the room dimension's stricter limit. `revenue` violates its limit when the
    product of a valid ticket count and price overflows.
    """
    column_name = col("column_name")
    text = col("text")
    checks = (
        when(
            column_name == rule.cell,
            when(~rule.well_formed("text"), "malformed").when(
                isnull(rule.accepted(rule.read("text"))), "limit"
            ),
        )
        for column, rule in RULES.items()
        if column != "title"
    )
    agg_exprs = [count(lit(1)).alias("bad_rows"), F.min("line_no").alias("first_line")]
    checked_values = (
        unpivot_cells(feed, ["source_file", "line_no"], REQUIRED_CELLS)
        .groupBy("source_file", "column_name", "raw_text")
        .agg(*agg_exprs)
        .withColumn("text", cleaned("raw_text"))
        .withColumn(
            "rule_name", when(text.isNull(), "missing").otherwise(coalesce(*checks))
        )
        .drop("raw_text", "text")
    )
    overflows = (
        parse_valid_values(feed, ["tickets", "price"], ["source_file", "line_no"])
        .dropna()
        .filter(isnull(revenue_of(col("tickets"), col("price"))))
        .groupBy("source_file")
        .agg(*agg_exprs)
        .withColumns({"column_name": lit("revenue"), "rule_name": lit("limit")})
    )
    return (
        with_pushdown_barrier(checked_values)
        .filter(isnotnull("rule_name"))
        .unionByName(overflows)
        .groupBy("source_file", "column_name", "rule_name")
        .agg(
            F.sum("bad_rows").alias("bad_rows"), F.min("first_line").alias("first_line")
        )
    )


def find_key_collisions(wide_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Find duplicate sale ids, conflicting theater zones and conflicting weekday labels."""
    sale = struct(*FEED_IDS, "boletos_vendidos", "precio_boleto")
    theaters = parse_valid_values(
        _count_raw_values(wide_df, THEATER.attributes), THEATER.attributes, ["count"]
    )
    dates = parse_valid_values(
        _count_raw_values(wide_df, DATE.attributes), DATE.attributes, ["count"]
    )
    name, city, zone = (folded(column) for column in THEATER.attributes)
    sales = keyed_df.dropna(subset="id_fact").withColumn("count", lit(1))
    has_conflict = col("variants") > 1
    return (
        _count_key_variants("fact_id", sales, col("id_fact"), lit(""), sale)
        .filter(col("row_count") > 1)
        .unionByName(
            _count_key_variants("theater", theaters.dropna(), name, city, zone).filter(
                has_conflict
            )
        )
        .unionByName(
            _count_key_variants(
                "date", dates.dropna(), col("show_date"), lit(""), col("weekday_name")
            ).filter(has_conflict)
        )
    )


def find_orphan_rows(feed: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return id-keyed rows with unmatched foreign keys, mapped by column in `missing_ids`."""
    missing_ids = {
        feed_id: when(isnull(ID_COLUMNS[table]), col(feed_id))
        for feed_id, table in FEED_IDS.items()
    }
    missing_id_map = map_from_arrays(
        lit(list(missing_ids)), array(*missing_ids.values())
    )
    return (
        with_known_ids(feed, dimensions)
        .filter(reduce(operator.or_, map(isnotnull, missing_ids.values())))
        .select(
            *feed.columns,
            map_filter(missing_id_map, lambda _, value: value.isNotNull()).alias(
                "missing_ids"
            ),
        )
    )


def summarize_missing_ids(orphans: DataFrame) -> DataFrame:
    """Return the row count and first source file per missing id in `find_orphan_rows` output."""
    return (
        orphans.select(
            "source_file", explode("missing_ids").alias("column_name", "missing_id")
        )
        .groupBy("column_name", "missing_id")
        .agg(
            count(lit(1)).alias("orphan_rows"), F.min("source_file").alias("first_file")
        )
    )


def _count_raw_values(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per combination of raw values for warehouse `columns`, so each is parsed once."""
    return feed.groupBy(*(RULES[column].cell for column in columns)).count()


def _count_key_variants(
    rule: str, df: DataFrame, key: Column, city: Column, variant: Column
) -> DataFrame:
    return df.groupBy(
        lit(rule).alias("rule_name"),
        key.cast("string").alias("key_text"),
        city.alias("key_city"),
    ).agg(F.sum("count").alias("row_count"), count_distinct(variant).alias("variants"))
