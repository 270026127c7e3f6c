"""Definitions of the five dimensions: their natural keys and the attributes of new members."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    month,
    struct,
    when,
    year,
)

from starlift.functions.cells import date_key
from starlift.functions.text import folded
from starlift.operators.cleaning import with_pushdown_barrier
from starlift.operators.joins import prefilter_history
from starlift.schemas import ID_COLUMNS, ROOM_TYPE_IDS


@dataclass(frozen=True)
class Dimension:
    """A dimension whose natural key is its normalized `texts` columns plus its `values` columns.

    A row is a candidate member if its natural key and `required` attributes are valid. `derive`
    computes the id and the other columns of a new member; without it, a surrogate key is
    generated. `numerous` marks a high-cardinality dimension, whose members repeat too rarely
    within a file to justify an extra shuffle to deduplicate them.
    """

    table: str
    texts: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    derive: Callable[[], dict[str, Column]] | None = None
    numerous: bool = False

    @property
    def id_column(self) -> str:
        return ID_COLUMNS[self.table]

    @property
    def identity(self) -> list[str]:
        """The natural key columns used to join sales to members."""
        return [*(f"{name}_key" for name in self.texts), *self.values]

    @property
    def attributes(self) -> list[str]:
        """The columns that come from the feed."""
        return [*self.texts, *self.values, *self.required, *self.optional]

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the normalized text columns of the natural key."""
        return df.withColumns({f"{name}_key": folded(name) for name in self.texts})

    def stored_ids(self, members: DataFrame, sales: DataFrame) -> DataFrame:
        """Return the lowest id per natural key that `sales` may need, to prevent join fan-out."""
        keyed_df = with_pushdown_barrier(
            self.with_keys(members).select(self.id_column, *self.identity)
        )
        filtered_df = prefilter_history(keyed_df, sales, self.identity)
        return filtered_df.groupBy(self.identity).agg(
            F.min(self.id_column).alias(self.id_column)
        )

    def is_offered(self) -> Column:
        """Return whether a validated sales row has a non-null key and required attributes."""
        return reduce(
            operator.and_, map(isnotnull, [*self.texts, *self.values, *self.required])
        )

    def members_named(
        self, sales: DataFrame, existing_df: DataFrame, by_delivery: bool = False
    ) -> DataFrame:
        """Return one row per natural key in `sales` that is an existing or valid new member.

        Existing members include their id. New members get the first `source_file` in which they
        are valid. When rows differ in spelling or attributes, the minimum value is used, so the
        result is independent of row order. With `by_delivery`, only rows from that first delivery
        are considered.
        """
        attribute_columns = [*self.texts, *self.required, *self.optional]
        is_candidate = self.is_offered()

        def min_valid_value(name: str) -> Column:
            if by_delivery and name != "source_file":
                sort_key = struct("source_file", isnull(name), name)
                return F.min(when(is_candidate, sort_key))[name].alias(name)
            return F.min(when(is_candidate, col(name))).alias(name)

        # `min` over strings needs a sort aggregate, so deduplicate with a hash aggregate first.
        # Without the barrier, Spark optimizes away a `distinct` directly below a `min`.
        referenced_df = sales.select(
            "source_file", *self.identity, *attribute_columns
        ).dropna(subset=self.identity)
        variants = (
            referenced_df
            if self.numerous
            else with_pushdown_barrier(referenced_df.distinct())
        )
        return (
            variants.groupBy(self.identity)
            .agg(*map(min_valid_value, ["source_file", *attribute_columns]))
            .join(self.stored_ids(existing_df, sales), self.identity, "left")
            .withColumn("is_new", isnull(self.id_column))
            .filter(~col("is_new") | isnotnull("source_file"))
        )


def _calendar_columns() -> dict[str, Column]:
    date = col("show_date")
    return {
        "date_id": date_key(date),
        "show_year": year(date),
        "show_month": month(date),
        "show_day": dayofmonth(date),
        "weekday_name": coalesce("weekday_name", date_format(date, "EEEE")),
    }


def _room_type_columns() -> dict[str, Column]:
    id_map = map_from_arrays(
        lit(list(ROOM_TYPE_IDS)), lit(list(ROOM_TYPE_IDS.values()))
    )
    return {"room_type_id": id_map[col("room_type")].cast("bigint")}


FILM = Dimension(
    "dim_film",
    texts=("title", "genre", "rating"),
    values=("runtime", "release_date"),
    numerous=True,
)
THEATER = Dimension("dim_theater", texts=("theater", "city"), required=("zone_name",))
ROOM = Dimension(
    "dim_room", texts=("room_title",), values=("room_number", "capacity"), numerous=True
)
DATE = Dimension(
    "dim_date",
    values=("show_date",),
    optional=("weekday_name",),
    derive=_calendar_columns,
)
ROOM_TYPE = Dimension("dim_room_type", texts=("room_type",), derive=_room_type_columns)

# Listed in join order. Small dimensions come first so that their string keys are dropped before
# the first shuffle.
DIMENSIONS = (ROOM_TYPE, DATE, THEATER, FILM, ROOM)
NATURAL_KEY_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.identity
)
