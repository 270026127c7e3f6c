"""Fact table aggregation by arbitrary dimension attributes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from starlift.operators.joins import fits_broadcast, lookup_join
from starlift.schemas import DIMENSION_TABLES, FACTS, ID_COLUMNS
from starlift.sources.tables import read_table

MONEY = "decimal(22,2)"

# Attributes derived from `show_date` alone.
PERIODS = {
    "show_year": "year(show_date)",
    "quarter_start": "trunc(show_date, 'quarter')",
    "month_start": "trunc(show_date, 'month')",
    "weekday_no": "weekday(show_date)",
}

_ATTRIBUTES = {
    "dim_date": ("show_date", "weekday_name", *PERIODS),
    "dim_room_type": ("room_type",),
    "dim_theater": ("theater", "city", "zone_name"),
    "dim_room": ("room_number", "seats"),
    "dim_film": ("title", "genre", "rating", "runtime", "release_date"),
}
DATE_ATTRIBUTES = _ATTRIBUTES["dim_date"]
_DERIVED = {**PERIODS, "seats": "capacity"}

# Measures that require a join to `dim_room`. `occupancy_points` sums per-showing occupancy.
_ROOM_MEASURES = {
    "capacity": "seats * showings",
    "occupancy_points": "coalesce(try_divide(100D * tickets, seats), 0D)",
}
BASE_MEASURES = ("showings", "tickets", "capacity", "revenue")


@dataclass(frozen=True)
class Star:
    """A star schema: the fact table, its dimensions and the report filters (`selections`).

    Only the dimensions a query needs are joined, and facts without a match in each of them are
    dropped. If `complete` is set, facts must have a match in every dimension.
    """

    facts: DataFrame
    dimensions: Mapping[str, DataFrame]
    selections: Mapping[str, Column] = field(default_factory=dict)
    complete: bool = False

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Star:
        """Build a star from `fact_sales` and the dimensions present in `tables`."""
        facts = tables[FACTS].withColumn("showings", lit(1).cast("bigint"))
        return cls(
            facts, {name: tables[name] for name in DIMENSION_TABLES if name in tables}
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the star schema tables from `data_dir`."""
        return cls.of({name: read_table(spark, data_dir, name) for name in ID_COLUMNS})

    def selecting(self, **conditions: Column) -> Star:
        """Return a copy filtered by attribute: `star.selecting(genre=F.col("genre") == "Drama")`.

        A condition replaces any existing filter on the same attribute.
        """
        return replace(self, selections={**self.selections, **conditions})

    def lifting(self, *attributes: str) -> Star:
        """Return a copy with the filters on `attributes` removed."""
        filters = {
            name: cond
            for name, cond in self.selections.items()
            if name not in attributes
        }
        return replace(self, selections=filters)

    def selected(self, attribute: str) -> Column:
        """Return the filter condition on `attribute`, or a literal true if there is none."""
        return self.selections.get(attribute, lit(True))

    def over(self, totals: DataFrame) -> Star:
        """Return a copy backed by precomputed `totals`, so reports can share one fact scan."""
        return replace(self, facts=totals)

    def last_day(self) -> Column:
        """Return the latest date in `dim_date` as a scalar subquery."""
        return self.dimensions["dim_date"].agg(F.max("show_date")).scalar()

    def totals(
        self, by: Sequence[str], measures: Sequence[str] = BASE_MEASURES
    ) -> DataFrame:
        """Sum the filtered facts per group. `capacity` counts a room's seats once per showing.

        Small dimensions are broadcast. Before each join to a large dimension, the facts are
        pre-aggregated by the columns still needed, which reduces a skewed film or room key to one
        row per group.
        """
        required_cols = {*by, *self.selections}
        sum_cols = {*measures}
        if room_measures := (sum_cols & _ROOM_MEASURES.keys()) - {*self.facts.columns}:
            required_cols.add("seats")
            sum_cols = (sum_cols - room_measures) | {"showings", "tickets"}
        df, large_dims = self.facts, {}
        for join_key, dim_df in self._members(required_cols).items():
            if fits_broadcast(dim_df):
                df = df.join(broadcast(dim_df), join_key)
            else:
                large_dims[join_key] = dim_df
        while large_dims:
            grain = [
                name
                for name in df.columns
                if name in required_cols or name in large_dims
            ]
            join_key = next(iter(large_dims))
            df = sum_by(df, grain, sorted(sum_cols)).join(
                large_dims.pop(join_key), join_key
            )
        df = df.withColumns(
            {name: expr(_ROOM_MEASURES[name]) for name in room_measures}
        )
        return sum_by(self._narrowed(df), by, measures)

    def showings(self, *attributes: str) -> DataFrame:
        """Return the filtered fact rows, unaggregated, with the given dimension attributes."""
        df = self.facts
        for join_key, dim_df in self._members({*attributes, *self.selections}).items():
            df = lookup_join(df, dim_df, [join_key], "inner", keys_from=self.facts)
        return self._narrowed(df)

    def _members(self, attributes: set[str]) -> dict[str, DataFrame]:
        """Return the dimensions that supply attributes missing from the facts, by join key."""
        missing = attributes - {*self.facts.columns}
        dims_by_key = {}
        for table, names in _ATTRIBUTES.items():
            required_cols = [name for name in names if name in missing]
            if required_cols or self.complete:
                exprs = (
                    f"{_DERIVED.get(name, name)} AS {name}" for name in required_cols
                )
                join_key = ID_COLUMNS[table]
                dims_by_key[join_key] = self.dimensions[table].selectExpr(
                    join_key, *exprs
                )
        return dims_by_key

    def _narrowed(self, df: DataFrame) -> DataFrame:
        for condition in self.selections.values():
            df = df.filter(condition)
        return df


def sum_by(df: DataFrame, by: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Sum `measures` per group."""
    return df.groupBy(*by).agg(*(total_of(name) for name in measures))


def total_of(measure: str, only: Column | None = None) -> Column:
    """Sum `measure`, keeping its column name. If `only` is given, sum only the matching rows."""
    total = F.sum(measure if only is None else when(only, col(measure)))
    return (total.cast(MONEY) if measure.endswith("revenue") else total).alias(measure)
