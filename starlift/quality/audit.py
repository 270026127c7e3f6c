"""Audit the stored star schema for constraint violations and implausible facts."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from starlift.operators.joins import lookup_join
from starlift.reports.star import Star
from starlift.schemas import (
    DIMENSION_TABLES,
    FACT_NATURAL_KEY,
    FACTS,
    ID_COLUMNS,
    STAR_TABLES,
)
from starlift.warehouse.dimensions import DIMENSIONS
from starlift.warehouse.rules import LIMITS


def audit_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate ids and natural keys, limit violations, orphans and unused members per table.

    For the fact table, `orphan_facts` counts rows missing at least one dimension member.
    """
    facts = tables[FACTS]
    natural_key_counts = [_identities(FACTS, facts, list(FACT_NATURAL_KEY))] + [
        _identities(dim.table, dim.with_keys(tables[dim.table]), dim.identity)
        for dim in DIMENSIONS
    ]
    matched_facts = facts
    for table in DIMENSION_TABLES:
        ids = tables[table].select(ID_COLUMNS[table])
        matched_facts = lookup_join(
            matched_facts, ids, ids.columns, "left_semi", keys_from=facts
        )
    row_count = count(lit(1))
    fact_counts = [
        facts.agg(
            row_count.alias("orphan_facts"),
            (row_count - count_distinct("sale_id")).alias("repeated_ids"),
        ),
        matched_facts.agg((-row_count).alias("orphan_facts")),
    ]
    return _sum_counts_by_table(
        STAR_TABLES,
        [
            "row_count",
            "repeated_ids",
            "repeated_identities",
            "limit_breaks",
            "orphan_facts",
            "unused_members",
        ],
        _count_member_usage(tables),
        *natural_key_counts,
        *(df.withColumn("table_name", lit(FACTS)) for df in fact_counts),
    )


def orphan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the facts whose foreign key is missing from each dimension, as `orphan_facts`."""
    return _sum_counts_by_table(
        DIMENSION_TABLES, ["orphan_facts"], _count_member_usage(tables)
    )


def find_implausible_facts(star: Star) -> DataFrame:
    """Return facts with more tickets than seats or a show date before the film's release."""
    excess_tickets = col("tickets").cast("bigint") - col("seats")
    days_early = datediff("release_date", "show_date")
    return (
        star.showings("title", "release_date", "show_date", "seats")
        .filter((excess_tickets > 0) | (days_early > 0))
        .select(
            "sale_id",
            "title",
            "theater_id",
            "show_date",
            "tickets",
            col("seats").alias("capacity"),
            greatest(excess_tickets, lit(0)).try_cast("int").alias("excess_tickets"),
            greatest(days_early, lit(0)).alias("days_early"),
        )
    )


def _count_member_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare fact foreign keys with all five dimensions in one aggregation, without a join."""
    fact_keys = tables[FACTS].select(
        *(col(ID_COLUMNS[table]).alias(table) for table in DIMENSION_TABLES)
    )
    id_dfs = [
        fact_keys.unpivot([], None, "table_name", "id").withColumn("in_fact", lit(True))
    ] + [
        tables[table].select(lit(table), ID_COLUMNS[table], lit(False))
        for table in DIMENSION_TABLES
    ]
    fact_count = count_if("in_fact")
    member_count = count_if(~col("in_fact"))
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("table_name", "id")
        .agg(
            when(member_count == 0, fact_count).alias("orphan_facts"),
            when(fact_count == 0, member_count).alias("unused_members"),
            when(member_count > 1, member_count - 1).alias("repeated_ids"),
        )
    )


def _identities(table: str, df: DataFrame, natural_key: list[str]) -> DataFrame:
    row_count = count(lit(1))
    return (
        df.groupBy(natural_key)
        .agg(
            row_count.alias("row_count"),
            (row_count - 1).alias("repeated_identities"),
            count_if(_violates_limits(df.columns)).alias("limit_breaks"),
        )
        .drop(*natural_key)
        .withColumn("table_name", lit(table))
    )


def _violates_limits(columns: list[str]) -> Column:
    return ~reduce(
        operator.and_, (LIMITS[name](col(name)) for name in columns if name in LIMITS)
    )


def _sum_counts_by_table(
    table_names: tuple[str, ...], count_cols: list[str], *partial_dfs: DataFrame
) -> DataFrame:
    """Sum partial `count_cols` by `table_name`, returning a row of zeros for an empty table."""
    df = (
        partial_dfs[0]
        .sparkSession.range(1)
        .select(explode(lit(list(table_names))).alias("table_name"))
    )
    for partial_df in partial_dfs:
        df = df.unionByName(partial_df, allowMissingColumns=True)
    return df.groupBy("table_name").agg(
        *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_cols)
    )
