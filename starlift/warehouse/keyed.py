"""Load sales that already contain the warehouse's dimension ids."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from starlift.functions.text import cleaned
from starlift.operators.joins import lookup_join
from starlift.schemas import FACT_NATURAL_KEY, FACTS, FEED_IDS, ID_COLUMNS
from starlift.warehouse.rules import RULES, revenue_of
from starlift.warehouse.tables import Warehouse, fact_years
from starlift.warehouse.validation import first_failure
from starlift.workspace import Scratch, load_time, side_by_side

REJECTED_KEYED_SALES = "refused_keyed_sales"

_REJECT_REASONS = {
    "tickets": ["tickets"],
    "price": ["price"],
    "revenue": ["revenue"],
    **{
        f"unknown_{table.removeprefix('dim_')}": [ID_COLUMNS[table]]
        for table in FEED_IDS.values()
    },
}


def with_known_ids(
    feed_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the feed's five foreign keys under their warehouse names, with null for unmatched ids."""
    result_df = feed_df
    for feed_id, table in FEED_IDS.items():
        member_id = col(ID_COLUMNS[table])
        lookup_df = dimensions[table].select(member_id, member_id.alias(feed_id))
        result_df = lookup_join(result_df, lookup_df, [feed_id], keys_from=feed_df)
    return result_df


def load_keyed_sales(
    warehouse: Warehouse, feed_df: DataFrame, loaded_at: datetime | None = None
) -> int:
    """Append valid rows that are not already in the fact table and return the number added.

    Dimensions are not modified. Invalid rows go to `REJECTED_KEYED_SALES` with a rejection reason.
    """
    tickets_rule = RULES["tickets"]
    price_rule = RULES["price"]
    validated_df = (
        with_known_ids(feed_df, warehouse.tables())
        .withColumn("price", cleaned("precio_boleto"))
        .withColumn("price", price_rule.read("price"))
        .withColumn("price", price_rule.accepted(col("price")))
        .withColumn("tickets", tickets_rule.accepted(col("boletos_vendidos")))
        .withColumn("revenue", revenue_of(col("tickets"), col("price")))
        .withColumn("reason", first_failure(_REJECT_REASONS))
    )
    with Scratch(warehouse.spark) as scratch, warehouse.store.transaction() as txn:
        validated_df, metrics = scratch.measure(validated_df, years=fact_years())
        rejected_df = validated_df.filter(isnotnull("reason")).select(
            *feed_df.columns, "reason"
        )
        valid_df = validated_df.filter(isnull("reason")).select(
            "source_file",
            lit(None).cast("bigint").alias("line_no"),
            lit(None).cast("string").alias("admitted_by"),
            *FACT_NATURAL_KEY,
            "revenue",
        )
        last_id, _ = side_by_side(
            warehouse.spark,
            partial(warehouse.last_id, FACTS),
            partial(txn.write, REJECTED_KEYED_SALES, rejected_df),
        )
        new_facts = warehouse.unstored(valid_df, metrics["years"])
        return warehouse.append_facts(
            txn, new_facts, last_id, load_time(loaded_at)
        ).rows
