"""Resolve dimension ids for feeds that reference members by name. Names must match exactly."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from starlift.operators.joins import lookup_join, materialize_for_broadcast
from starlift.schemas import FEED_IDS, ID_COLUMNS
from starlift.sources.tables import empty_dataframe

_LINEAGE_SCHEMA = "created_at timestamp_ntz, source_file string"


@dataclass(frozen=True)
class NameLookup:
    """Look up `feed_id` by the feed column `name`, plus `qualifier` if the feed has that column.

    `stored_as` lists the corresponding dimension columns.
    """

    feed_id: str
    name: str
    qualifier: str | None
    stored_as: tuple[str, ...]

    def columns(self, qualified: bool) -> list[str]:
        """Return the feed columns to use as join keys."""
        return (
            [self.name, self.qualifier] if qualified and self.qualifier else [self.name]
        )

    def ids(
        self,
        dimensions: Mapping[str, DataFrame],
        qualified: bool,
        all_matches: bool = False,
    ) -> DataFrame:
        """Return the lowest id for each name, or all of its ids if `all_matches` is set."""
        table = FEED_IDS[self.feed_id]
        join_keys = self.columns(qualified)
        members = dimensions[table].select(
            *self.stored_as[: len(join_keys)], ID_COLUMNS[table]
        )
        members = members.toDF(*join_keys, self.feed_id).dropna()
        if all_matches:
            return members
        return members.groupBy(join_keys).agg(F.min(self.feed_id).alias(self.feed_id))

    def oldest(self, dimensions: Mapping[str, DataFrame], qualified: bool) -> DataFrame:
        """Return the earliest member for each name as a struct of `added_at`, `added_by` and `id`.

        This is the member that has the lowest id when files are loaded one at a time. `added_at`
        and `added_by` are the load timestamp and source file; both are null for members that
        were not added by a load.
        """
        table = FEED_IDS[self.feed_id]
        join_keys = self.columns(qualified)
        lineage_df = empty_dataframe(dimensions[table].sparkSession, _LINEAGE_SCHEMA)
        members = dimensions[table].unionByName(lineage_df, allowMissingColumns=True)
        added_at = when(isnotnull("source_file"), col("created_at"))
        lineage_columns = ["added_at", "added_by"]
        projection = [
            *self.stored_as[: len(join_keys)],
            added_at,
            "source_file",
            ID_COLUMNS[table],
        ]
        members = (
            members.select(projection)
            .toDF(*join_keys, *lineage_columns, "id")
            .dropna(subset=join_keys)
        )
        if self.qualifier and not qualified:
            # Many members share an unqualified name. Hash-aggregate first to sort fewer rows.
            members = members.groupBy(*join_keys, *lineage_columns).agg(
                F.min("id").alias("id")
            )
        return members.groupBy(join_keys).agg(
            F.min(struct(*lineage_columns, "id")).alias(self.feed_id)
        )


LOOKUPS = (
    NameLookup("id_pelicula", "titulo", None, ("title",)),
    NameLookup("id_teatro", "nombre_teatro", "ciudad", ("theater", "city")),
    NameLookup("id_sala", "numero_sala", "titulo", ("room_number", "room_title")),
    NameLookup("id_tipo_sala", "tipo", None, ("room_type",)),
)


def resolve_ids(
    feed_df: DataFrame, dimensions: Mapping[str, DataFrame], all_matches: bool = False
) -> DataFrame:
    """Add each missing id column whose name column is in the cleaned feed; null if unmatched.

    An ambiguous name resolves to its lowest id. With `all_matches`, it produces one row per id.
    """
    result_df = feed_df
    for lookup in LOOKUPS:
        if lookup.feed_id not in feed_df.columns and lookup.name in feed_df.columns:
            qualified = lookup.qualifier in feed_df.columns
            lookup_df = lookup.ids(dimensions, qualified, all_matches)
            if lookup.qualifier and not qualified:
                lookup_df = materialize_for_broadcast(
                    lookup_df
                )  # Room numbers have low cardinality.
            result_df = lookup_join(
                result_df, lookup_df, lookup.columns(qualified), keys_from=feed_df
            )
    return result_df
