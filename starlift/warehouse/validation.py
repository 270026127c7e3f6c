"""Parse the main feed's raw strings into typed sales and tag invalid rows with a reject reason."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, struct, when

from starlift.functions.text import cleaned, folded, is_blank
from starlift.operators.cleaning import with_pushdown_barrier
from starlift.operators.joins import lookup_join
from starlift.schemas import SALES_CELLS
from starlift.warehouse.dimensions import DIMENSIONS, FILM, ROOM, THEATER
from starlift.warehouse.rules import REQUIRED_CELLS, RULES, revenue_of

log = logging.getLogger(__name__)

UNKNOWN_THEATER = "unknown_theater"

# Reject reasons in evaluation order, each mapped to the columns that must be valid to pass.
_REJECT_REASONS = {
    "tickets": ["tickets"],
    "price": ["price"],
    "revenue": ["revenue"],
    "film": FILM.attributes,
    "room": ROOM.attributes,
    "room_type": ["room_type"],
    "date": ["show_date"],
    "theater": THEATER.texts,
}


def can_sync(columns: Iterable[str]) -> bool:
    """Return whether the feed has all required columns, logging a warning if not."""
    missing = sorted(set(REQUIRED_CELLS) - set(columns))
    if missing:
        log.warning(
            "Skipping the warehouse sync: the feed lacks %s", ", ".join(missing)
        )
    return not missing


def parse_valid_values(
    feed: DataFrame,
    columns: Sequence[str],
    passthrough: Sequence[str | Column] = (),
    distinct: bool = False,
) -> DataFrame:
    """Parse the warehouse `columns` from the feed's raw strings, setting invalid values to null.

    Each step is a separate projection, so every value is cleaned and parsed only once. If
    `distinct` is set, the raw rows are deduplicated first.
    """
    aliases = {RULES[column].cell: f"_{RULES[column].cell}" for column in columns}
    if distinct:
        feed = feed.select(*passthrough, *aliases).distinct()
    clean_df = feed.select(
        *passthrough, *(cleaned(col).alias(name) for col, name in aliases.items())
    )
    passthrough_names = clean_df.columns[: len(passthrough)]
    parsed_df = with_pushdown_barrier(clean_df).select(
        *passthrough_names,
        *(RULES[name].read(aliases[RULES[name].cell]).alias(name) for name in columns),
    )
    return with_pushdown_barrier(parsed_df).select(
        *passthrough_names, *map(_null_if_invalid, columns)
    )


@cache
def _null_if_invalid(column: str) -> Column:
    return RULES[column].accepted(F.col(column)).alias(column)


def all_blank(columns: Iterable[str] = SALES_CELLS) -> Column:
    """Check whether all raw columns are null after cleaning. Short-circuits on a non-blank one."""
    return reduce(operator.and_, (is_blank(column) for column in columns))


def first_failure(reasons: Mapping[str, Sequence[str]]) -> Column:
    """Return the first reject reason that has a null in one of its required columns."""
    return coalesce(
        *(
            when(isnull(name), reason)
            for reason, names in reasons.items()
            for name in names
        )
    )


def validate_sales(feed: DataFrame) -> DataFrame:
    """Return each feed row's parsed values, normalized keys, `revenue` and reject `reason`.

    `feed` must have `source_file`, `line_no` and the required columns. Raw `cells` are retained for
    rows that may be quarantined: rejects, and rows without a zone, whose theater may be unknown.
    """
    present = set(feed.columns)
    cast_exprs = (
        f"string({col if col in present else 'NULL'}) AS {col}" for col in SALES_CELLS
    )
    raw_df = feed.selectExpr("source_file", "line_no", *cast_exprs)
    passthrough = ["source_file", "line_no", struct(*SALES_CELLS).alias("cells")]
    sales = parse_valid_values(raw_df, list(RULES), passthrough)
    for step in _validation_steps():
        sales = sales.withColumns(step)
    return sales


@cache
def _validation_steps() -> list[dict[str, Column]]:
    text_columns = [
        col for dimension in DIMENSIONS if dimension != ROOM for col in dimension.texts
    ]
    is_blank_row = isnull("tickets") & all_blank(f"cells.{col}" for col in SALES_CELLS)
    return [
        {
            "revenue": revenue_of(F.col("tickets"), F.col("price")),
            **{f"{col}_key": folded(col) for col in text_columns},
        },
        {
            "room_title_key": when(isnotnull("room_title"), F.col("title_key")),
            "reason": when(is_blank_row, "blank").otherwise(
                first_failure(_REJECT_REASONS)
            ),
        },
        {"cells": when(isnotnull("reason") | isnull("zone_name"), F.col("cells"))},
    ]


def needs_known_theater() -> Column:
    """Check whether a valid sale's theater must be resolved from another row or the warehouse."""
    return isnull("reason") & isnull("zone_name")


def flag_unknown_theaters(sales: DataFrame, theaters: DataFrame) -> DataFrame:
    """Set `reason` for sales whose theater is neither in `theaters` nor defined by any sale."""
    feed_keys = sales.filter(THEATER.is_offered()).select(THEATER.identity)
    known_keys = feed_keys.unionByName(
        THEATER.with_keys(theaters).select(THEATER.identity)
    ).distinct()
    unresolved_df = sales.filter(needs_known_theater())
    checked_df = (
        lookup_join(
            unresolved_df, known_keys.withColumn("known", lit(True)), THEATER.identity
        )
        .withColumn("reason", when(isnull("known"), UNKNOWN_THEATER))
        .drop("known")
    )
    return sales.filter(~needs_known_theater()).unionByName(checked_df)
