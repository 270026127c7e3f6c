"""Detect facts superseded by corrections. The star schema is append-only and keeps both versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starlift.operators.joins import lookup_join, materialize_for_broadcast
from starlift.schemas import FACT_NATURAL_KEY, MEMBER_IDS


def find_superseded_facts(facts: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the facts whose tickets and price match no sale in their showing's latest load.

    Sales with the same five dimension keys are versions of one showing. A load consists of all
    facts with the same `loaded_at`. The sales in `incoming_df`, which must have `source_file` and
    `line_no`, are treated as the most recent load. The `new_*` columns describe the replacement,
    which is the last sale of the latest load.
    """
    sales = facts.withColumn("incoming", lit(False)).unionByName(
        incoming_df.select(
            *FACT_NATURAL_KEY, "source_file", "line_no", lit(True).alias("incoming")
        ),
        allowMissingColumns=True,
    )
    load_order = struct("incoming", "loaded_at").alias("load")
    sale_columns = ("sale_id", "source_file", "line_no", "tickets", "price")
    versions = sales.groupBy(*FACT_NATURAL_KEY).agg(
        F.max(struct(load_order, *sale_columns)).alias("last")
    )
    corrections = (
        versions.groupBy(*MEMBER_IDS)
        .agg(F.max("last").alias("new"), F.min("last.load").alias("oldest"))
        .filter(col("oldest") < col("new.load"))
    )
    superseded_df = (
        lookup_join(
            versions,
            materialize_for_broadcast(corrections),
            MEMBER_IDS,
            "inner",
            keys_from=facts,
        )
        .filter(col("last.load") < col("new.load"))
        .select(*FACT_NATURAL_KEY, "new")
    )
    return lookup_join(
        facts, materialize_for_broadcast(superseded_df), FACT_NATURAL_KEY, "inner"
    ).select(
        "sale_id",
        "tickets",
        "price",
        "revenue",
        *(col("new")[name].alias(f"new_{name}") for name in sale_columns),
    )


def current_facts(facts: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Return the facts to report on, excluding a materialized `find_superseded_facts` result."""
    return lookup_join(facts, superseded_df.select("sale_id"), ["sale_id"], "left_anti")
