"""Detection of near-duplicate film records caused by data entry errors in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from starlift.operators.components import connected_components
from starlift.operators.joins import lookup_join
from starlift.warehouse.dimensions import FILM
from starlift.workspace import Scratch, materialize

_ATTRIBUTE_COLUMNS = [name for name in FILM.identity if name != "title_key"]


def group_duplicate_films(films: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `film_id` to a `group_id`, the lowest ID connected to it through near duplicates.

    After text normalization, two films are near duplicates if they differ in only one of genre,
    rating, runtime and release date, or only in the title, with an edit distance of 1.
    """
    keyed_df = scratch.keep(FILM.with_keys(films).select("film_id", *FILM.identity))
    components = connected_components(find_near_duplicate_edges(keyed_df), scratch)
    grouped_df = keyed_df.join(
        components.toDF("film_id", "group_id"), "film_id", "left"
    )
    return grouped_df.select(
        "film_id", coalesce("group_id", "film_id").alias("group_id")
    )


def find_near_duplicate_edges(films: DataFrame) -> DataFrame:
    """Return edges that connect all near duplicates, without enumerating every pair.

    Each film gets one wildcard pattern per attribute, title character and insertion point. Films
    that share a pattern are near duplicates, so linking each to the lowest `film_id` among them
    yields the same connected components as linking all pairs.
    """
    patterns = _build_attribute_wildcards(films).unionByName(
        _build_title_wildcards(films)
    )
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(F.min("film_id").alias("lowest"), F.max("film_id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    return (
        lookup_join(
            patterns, materialize(shared_patterns, "patterns"), ["pattern"], "inner"
        )
        .filter(col("film_id") != col("lowest"))
        .select(col("film_id").alias("left"), col("lowest").alias("right"))
        .distinct()
    )


def with_group_totals(groups: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each group's film count and total tickets sold."""
    tickets_by_film = facts.groupBy("film_id").agg(F.sum("tickets").alias("tickets"))
    totals = (
        groups.join(tickets_by_film, "film_id", "left")
        .groupBy("group_id")
        .agg(
            count(lit(1)).alias("group_size"),
            coalesce(F.sum("tickets"), lit(0)).alias("group_tickets"),
        )
    )
    return lookup_join(groups, totals, ["group_id"])


def _build_attribute_wildcards(films: DataFrame) -> DataFrame:
    wildcard_pos = col("gap")
    masked_attributes = (
        when(wildcard_pos != -index, col(name)).alias(name)
        for index, name in enumerate(_ATTRIBUTE_COLUMNS, start=1)
    )
    wildcard_positions = explode(sequence(lit(-len(_ATTRIBUTE_COLUMNS)), lit(-1)))
    return films.withColumn("gap", wildcard_positions).select(
        "film_id",
        struct(wildcard_pos, "title_key", *masked_attributes).alias("pattern"),
    )


def _build_title_wildcards(films: DataFrame) -> DataFrame:
    """Build title patterns with a one-character wildcard, or a zero-width one for insertions."""
    title = col("title_key")
    wildcard_pos = col("gap")
    masked_title = concat(
        left(title, wildcard_pos), substr(title, wildcard_pos + col("width") + 1)
    )
    return (
        _filter_typo_candidates(films)
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("gap", explode(sequence(lit(0), length(title))))
        .select(
            "film_id",
            struct(
                wildcard_pos, masked_title.alias("title_key"), *_ATTRIBUTE_COLUMNS
            ).alias("pattern"),
        )
    )


def _filter_typo_candidates(films: DataFrame) -> DataFrame:
    """Keep the few films that differ from another in title alone. Only these can be typos."""
    candidate_keys = (
        films.groupBy(_ATTRIBUTE_COLUMNS)
        .agg((F.min("title_key") < F.max("title_key")).alias("contested"))
        .filter("contested")
    )
    return lookup_join(films, candidate_keys, _ATTRIBUTE_COLUMNS, "left_semi")
