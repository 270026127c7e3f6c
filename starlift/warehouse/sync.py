"""Merge sales into the star schema: new dimension members first, then new facts.

A sync is atomic and idempotent: it is a single commit, and rerunning it adds nothing.

A backlog of deliveries is processed with set-based operations instead of a loop. A member is
created by the first delivery with a valid row for it, and a fact belongs to the first delivery
that can load it. Taking the minimum `source_file` therefore gives the same result as sequential
loading in a fixed number of Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from starlift.functions.text import dataset_of
from starlift.operators.cleaning import with_pushdown_barrier
from starlift.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_for_broadcast,
)
from starlift.schemas import FACT_NATURAL_KEY, FACTS, STAR_TABLES
from starlift.sources.store import Transaction
from starlift.warehouse.dimensions import (
    DATE,
    DIMENSIONS,
    FILM,
    ROOM,
    THEATER,
    Dimension,
)
from starlift.warehouse.rules import revenue_of
from starlift.warehouse.tables import (
    REJECTED_SALES,
    WAITING_SALES,
    Warehouse,
    fact_years,
)
from starlift.warehouse.validation import (
    UNKNOWN_THEATER,
    can_sync,
    needs_known_theater,
    parse_valid_values,
    validate_sales,
)
from starlift.workspace import Scratch, load_time, side_by_side

DELIVERY_AUDIT = "delivery_audit"

# Sentinel for previous loads. It sorts before every real delivery name.
_EARLIER_LOADS = ""

_ADDED_COUNT_COLUMNS = {
    "films_added": FILM,
    "theaters_added": THEATER,
    "rooms_added": ROOM,
    "dates_added": DATE,
}


def sync_feed(
    warehouse: Warehouse,
    feed_df: DataFrame,
    *,
    deliveries: DataFrame | None = None,
    all_new: bool = False,
    label: str | None = None,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Validate raw sales and run `sync_sales`. Warn and skip if required columns are missing."""
    if not can_sync(feed_df.columns):
        return dict.fromkeys(STAR_TABLES, 0)
    with Scratch(warehouse.spark) as scratch:
        sales = scratch.keep(validate_sales(feed_df))
        options = {"all_new": all_new, "label": label, "loaded_at": loaded_at}
        return sync_sales(warehouse, sales, deliveries=deliveries, **options)


def sync_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    *,
    deliveries: DataFrame | None = None,
    all_new: bool = False,
    label: str | None = None,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Merge a materialized `validate_sales` result and return the number of rows added per table.

    By default, all rows form one batch: duplicates within it are all loaded, and every pending
    sale (one waiting for its theater) is retried.

    If `deliveries`, a DataFrame of distinct `source_file` values, is given, each file is a separate
    batch, ordered by `source_file`. A pending sale is then retried with each later delivery of its
    dataset, and one row per delivery is appended to `DELIVERY_AUDIT`.

    A sale with the same file, line number and raw values as a pending sale is treated as a
    redelivery of it. Set `all_new` to skip this check when the rows are known to be new, for
    example when a file name is reused.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.store.transaction(label) as txn:
        _Sync(
            warehouse, txn, scratch, sales, deliveries, load_time(loaded_at), all_new
        ).run()
    return {table: txn.rows_written(table) for table in STAR_TABLES}


def sync_folders(warehouse: Warehouse, sales: DataFrame, label: str) -> None:
    """Sync like `sync_sales`, treating each top-level folder of `source_file` as one delivery.

    Folders are processed in name order, and one row per folder is appended to `DELIVERY_AUDIT`. A
    sale whose theater is unknown as of its delivery stays pending until its folder is synced again.
    """
    folder = substring_index("source_file", "/", 1)
    folders = sales.select(folder.alias("source_file")).distinct()
    with Scratch(warehouse.spark) as scratch, warehouse.store.transaction(label) as txn:
        _Sync(
            warehouse, txn, scratch, sales, folders, load_time(), by_folder=True
        ).run()


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    feed_df: DataFrame,
    loaded_at: datetime | None = None,
) -> int:
    """Append valid new members from raw sales to one dimension and return the number added."""
    parsed_df = parse_valid_values(
        feed_df, dimension.attributes, ["source_file"], distinct=True
    )
    sales = with_pushdown_barrier(dimension.with_keys(parsed_df))
    referenced_members = dimension.members_named(
        sales, warehouse.table(dimension.table)
    )
    new_members = warehouse.with_ids(dimension, referenced_members.filter("is_new"))
    with warehouse.store.transaction() as txn:
        return warehouse.append_members(
            txn, dimension, new_members, load_time(loaded_at)
        ).rows


def match_stored(sales: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the validated sales that match all five dimensions, with their ids. Nothing is loaded.

    `stored_sale_id` is the lowest id among existing facts with the same natural key, if any.
    """
    matched_df = sales
    for dimension in DIMENSIONS:
        lookup_df = dimension.stored_ids(tables[dimension.table], sales)
        matched_df = lookup_join(
            matched_df, lookup_df, dimension.identity, "inner", keys_from=sales
        )
        matched_df = matched_df.drop(*dimension.identity)
    facts = (
        tables[FACTS]
        .groupBy(*FACT_NATURAL_KEY)
        .agg(F.min("sale_id").alias("stored_sale_id"))
    )
    # A salted join counts its keys first, so materialize to avoid recomputing the joins above.
    return lookup_join(
        matched_df if fits_broadcast(facts) else materialize_for_broadcast(matched_df),
        facts,
        FACT_NATURAL_KEY,
    )


@dataclass
class _Sync:
    """A single sync: resolve dimension members, join their ids to the sales, and write new rows."""

    warehouse: Warehouse
    change: Transaction
    scratch: Scratch
    batch: DataFrame
    deliveries: DataFrame | None
    loaded_at: Column
    all_new: bool = False
    by_folder: bool = False

    @property
    def delivery(self) -> Column:
        return (
            substring_index("source_file", "/", 1)
            if self.by_folder
            else col("source_file")
        )

    @property
    def by_delivery(self) -> bool:
        return self.deliveries is not None

    def run(self) -> None:
        run_concurrently = partial(side_by_side, self.warehouse.spark)
        sales = self._with_carried()
        last_sale_id, *member_results = run_concurrently(
            partial(self.warehouse.last_id, FACTS),
            *(
                partial(self._name_members, dimension, sales)
                for dimension in DIMENSIONS
            ),
        )
        members = {
            dimension: df for dimension, (df, _) in zip(DIMENSIONS, member_results)
        }
        append_members = partial(
            self.warehouse.append_members, self.change, loaded_at=self.loaded_at
        )
        run_concurrently(
            partial(self._add_facts, sales, members, last_sale_id),
            self._keep_rejects,
            *(
                partial(append_members, dimension, df)
                for dimension, (df, metrics) in zip(DIMENSIONS, member_results)
                if metrics["new"]
            ),
        )

    def _with_carried(self) -> DataFrame:
        """Union the batch with the pending sales it does not redeliver, flagged as `carried`."""
        sales = self.batch.withColumn("carried", lit(False))
        store = self.warehouse.store
        if not store.has_rows(WAITING_SALES):
            return sales
        pending_df = store.read(WAITING_SALES)
        join_keys = ["source_file", "line_no", "cells"]
        if not self.all_new:
            incoming_keys = self.batch.filter(needs_known_theater()).select(join_keys)
            pending_df = self.scratch.keep(
                pending_df.join(incoming_keys, join_keys, "left_anti")
            )
        retry_df = pending_df.drop("reason").withColumn("carried", lit(True))
        return sales.unionByName(retry_df, allowMissingColumns=True)

    def _name_members(
        self, dimension: Dimension, sales: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the members referenced by `sales` and a `new` metric counting the new ones.

        The dimension table is read only here. Sales are later joined to this subset.
        """
        existing_df = self.warehouse.table(dimension.table)
        candidates = sales.withColumn("source_file", self.delivery)
        members = dimension.members_named(candidates, existing_df, self.by_delivery)
        members = self.warehouse.with_ids(dimension, members)
        return self.scratch.measure(members, new=count_if("is_new"))

    def _keep_rejects(self) -> None:
        validated_df = self.batch.select("source_file", "line_no", "reason", "cells")
        self.change.write(REJECTED_SALES, validated_df.filter(isnotnull("reason")))

    def _add_facts(
        self,
        sales: DataFrame,
        members: Mapping[Dimension, DataFrame],
        last_sale_id: int,
    ) -> None:
        keyed_df, metrics = self.scratch.measure(
            self._keyed(sales, members),
            years=fact_years(),
            late=count_if(isnull("turn") & isnotnull("known_from")),
        )
        if metrics["late"] and not self.by_folder:
            keyed_df = self._admit_late(keyed_df)
        pending_df = keyed_df.filter(isnull("turn")).select("as_validated.*")
        pending_df = pending_df.withColumn("reason", lit(UNKNOWN_THEATER))
        loadable_df = keyed_df.filter(isnotnull("turn")).drop("as_validated")
        new_facts = self.warehouse.unstored(
            loadable_df, metrics["years"], "turn" if self.by_delivery else None
        )
        # Recomputing revenue is cheaper than carrying it through the shuffles.
        new_facts = new_facts.withColumn(
            "revenue", revenue_of(col("tickets"), col("price"))
        )
        write_result, _ = side_by_side(
            self.warehouse.spark,
            partial(
                self.warehouse.append_facts,
                self.change,
                new_facts,
                last_sale_id,
                self.loaded_at,
            ),
            partial(self.change.write, WAITING_SALES, pending_df, replace=True),
        )
        if self.by_delivery:
            audit_df = self._audit(
                keyed_df, self.warehouse.store.scan(write_result), members
            )
            self.change.write(DELIVERY_AUDIT, audit_df)

    def _keyed(
        self, sales: DataFrame, members: Mapping[Dimension, DataFrame]
    ) -> DataFrame:
        """Join dimension ids to the valid sales.

        `turn` is the sale's own delivery if its theater is known by then. Sales that may end up
        pending keep a copy of the original row in `as_validated`.
        """
        original_row = when(needs_known_theater(), struct(*self.batch.columns))
        sales = df = sales.filter(isnull("reason")).withColumn(
            "as_validated", original_row
        )
        known_from = when(col("is_new"), col("source_file")).otherwise(_EARLIER_LOADS)
        for dimension in DIMENSIONS:
            extra_columns = (
                [known_from.alias("known_from")] if dimension == THEATER else []
            )
            lookup_df = members[dimension].select(
                dimension.id_column, *dimension.identity, *extra_columns
            )
            df = lookup_join(df, lookup_df, dimension.identity, keys_from=sales).drop(
                *dimension.identity
            )
        is_on_time = isnotnull("known_from")
        if self.by_delivery:
            is_on_time = ~col("carried") & (col("known_from") <= self.delivery)
        return df.select(
            "source_file",
            "line_no",
            *FACT_NATURAL_KEY,
            "carried",
            "known_from",
            "as_validated",
            when(is_on_time, self.delivery).alias("turn"),
            lit(None).cast("string").alias("admitted_by"),
        )

    def _admit_late(self, keyed_df: DataFrame) -> DataFrame:
        """Assign each sale with a late-arriving theater to its dataset's next delivery, if any."""
        late_df = keyed_df.filter(isnull("turn")).withColumn(
            "dataset", dataset_of("source_file")
        )
        assigned_df = lookup_join(
            late_df,
            _find_next_deliveries(late_df, self.deliveries),
            ["dataset", "known_from"],
        )
        assigned_df = assigned_df.withColumns(
            dict.fromkeys(["turn", "admitted_by"], col("next_delivery"))
        )
        retried_df = self.scratch.keep(assigned_df.select(keyed_df.columns))
        return keyed_df.filter(isnotnull("turn")).unionByName(retried_df)

    def _audit(
        self,
        keyed_df: DataFrame,
        facts: DataFrame,
        members: Mapping[Dimension, DataFrame],
    ) -> DataFrame:
        """Build audit counts that reconcile each delivery's input rows with their outcomes."""
        is_late = isnotnull("admitted_by")
        flag_dfs = [
            _flag_conditions(self.deliveries),
            _flag_conditions(
                self.batch, rows_in=lit(True), rows_rejected=isnotnull("reason")
            ),
            _flag_conditions(
                keyed_df.filter(~col("carried")), rows_waiting=is_late | isnull("turn")
            ),
            _flag_conditions(
                facts.withColumn("source_file", coalesce("admitted_by", "source_file")),
                rows_loaded=~is_late,
                late_loaded=is_late,
            ),
            *(
                _flag_conditions(
                    members[dimension].filter("is_new"), **{name: lit(True)}
                )
                for name, dimension in _ADDED_COUNT_COLUMNS.items()
            ),
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs
        )
        return (
            combined_df.groupBy(self.delivery.alias("source_file"))
            .agg(*(count_if(name).alias(name) for name in combined_df.columns[1:]))
            .select(
                "source_file",
                "rows_in",
                "rows_loaded",
                expr(
                    "rows_in - rows_loaded - rows_waiting - rows_rejected AS rows_present"
                ),
                "rows_waiting",
                "rows_rejected",
                "late_loaded",
                *_ADDED_COUNT_COLUMNS,
            )
        )


def _flag_conditions(rows: DataFrame, **conditions: Column) -> DataFrame:
    return rows.select(
        "source_file",
        *(condition.alias(name) for name, condition in conditions.items()),
    )


def _find_next_deliveries(late_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find the `next_delivery` for each `dataset` and `known_from` in the late sales.

    This is the dataset's first delivery at or after `known_from`, or null if there is none. The
    window runs over file names only, not individual sales rows.
    """
    dataset = dataset_of("source_file").alias("dataset")
    timeline_df = deliveries.select(
        dataset, col("source_file").alias("known_from"), "source_file"
    )
    lookahead_window = Window.partitionBy("dataset").orderBy(desc("known_from"))
    return (
        late_df.select("dataset", "known_from")
        .dropna()
        .distinct()
        .unionByName(timeline_df, allowMissingColumns=True)
        .withColumn("next_delivery", F.min("source_file").over(lookahead_window))
        .filter(isnull("source_file"))
        .drop("source_file")
    )
