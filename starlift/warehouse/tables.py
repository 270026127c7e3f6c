"""The six append-only star schema tables in a `TableStore`."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, current_user, expr, lit
from pyspark.sql.types import StructType

from starlift.operators.ids import with_new_ids
from starlift.operators.incremental import filter_first_deliveries
from starlift.operators.joins import lookup_join, prefilter_history
from starlift.schemas import (
    FACT_NATURAL_KEY,
    FACTS,
    ID_COLUMNS,
    SCHEMAS,
    STAR_TABLES,
    get_column_names,
)
from starlift.sources.filesystem import qualify_path
from starlift.sources.store import TableStore, Transaction, TableWrite
from starlift.sources.tables import read_table, table_path
from starlift.warehouse.dimensions import Dimension
from starlift.workspace import side_by_side

REJECTED_SALES = "rejected_sales"
WAITING_SALES = "waiting_sales"

# Facts are partitioned by year, taken from the leading digits of date_id.
_YEAR = "date_year"
_IDS_PER_YEAR = 10_000


class Warehouse:
    """Reads and appends to the star schema. Rows added by a load include lineage columns."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    @classmethod
    def reset(cls, store: TableStore) -> Warehouse:
        """Create empty tables, or truncate the existing ones along with the quarantine tables."""
        with store.transaction() as txn:
            for table in STAR_TABLES:
                txn.clear(table, StructType.fromDDL(SCHEMAS[table]))
            _clear_quarantine(txn)
        return cls(store)

    @classmethod
    def adopt(
        cls, store: TableStore, data_dir: str, copy: Collection[str] = ()
    ) -> Warehouse:
        """Initialize the warehouse from the star schema in `data_dir`, which is never modified.

        Tables listed in `copy` are copied into the store. The rest are linked as external tables
        to avoid the cost of copying, and only their new rows are written to the store.
        """
        warehouse = cls(store)
        data_dir = qualify_path(store.spark, data_dir)
        with store.transaction() as txn:
            copy_jobs = []
            for table in STAR_TABLES:
                df = read_table(store.spark, data_dir, table)
                if table in copy:
                    copy_jobs.append(
                        partial(warehouse._write, txn, table, df, replace=True)
                    )
                else:
                    txn.link(table, table_path(data_dir, table), df.schema)
            side_by_side(store.spark, *copy_jobs)
            _clear_quarantine(txn)
        return warehouse

    def check(self) -> None:
        """Raise an error if any of the six tables is inaccessible."""
        self.tables()

    def table(self, name: str) -> DataFrame:
        """Read a table, selecting only the columns declared in its schema."""
        return self.store.read(name).select(get_column_names(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        return {name: self.table(name) for name in STAR_TABLES}

    def loaded_rows(self, name: str) -> DataFrame:
        """Return the rows appended to a table by loads, including their lineage columns."""
        _, *load_writes = self.store.writes(name)
        return (
            self.store.scan(*load_writes) if load_writes else self.table(name).limit(0)
        )

    def quarantine(self) -> DataFrame:
        """Return each rejected or pending feed row once, with its `reason` and raw `cells`."""
        rejected = self.store.read(REJECTED_SALES).distinct()
        return rejected.unionByName(
            self.store.read(WAITING_SALES).select(rejected.columns)
        )

    def last_id(self, table: str) -> int:
        """Return the highest ID in use from write metrics. Only adopted tables need a scan."""
        max_ids = [
            write.figures["last_id"] for write in self.store.writes(table) if write.rows
        ]
        if not max_ids and self.store.has_rows(table):
            max_ids = self.table(table).agg(F.max(ID_COLUMNS[table])).fillna(0).first()
        return max([0, *max_ids])

    def with_ids(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Assign IDs and derived columns to the new members from `Dimension.members_named`."""
        members = members.withColumnRenamed(dimension.id_column, "stored_id")
        if dimension.derive:
            members = members.withColumns(dimension.derive())
        else:
            members = with_new_ids(
                members, dimension.id_column, self.last_id(dimension.table)
            )
        member_id = coalesce("stored_id", dimension.id_column)
        return members.withColumn(dimension.id_column, member_id).drop("stored_id")

    def append_members(
        self,
        txn: Transaction,
        dimension: Dimension,
        members: DataFrame,
        loaded_at: Column,
    ) -> TableWrite:
        """Append the new members from `with_ids` to the dimension table, with audit columns."""
        audit_columns = {
            "created_at": loaded_at,
            "created_by": current_user(),
            "modified_at": lit(None).cast("timestamp_ntz"),
            "modified_by": lit(None).cast("string"),
        }
        new_members = members.filter("is_new").withColumns(audit_columns)
        columns = dict.fromkeys(
            [*get_column_names(dimension.table), "created_at", "source_file"]
        )
        return self._write(txn, dimension.table, new_members.select(*columns))

    def unstored(
        self, sales: DataFrame, years: Sequence[int], delivery_column: str | None = None
    ) -> DataFrame:
        """Return sales not yet in the fact table, scanning only their `fact_years` partitions.

        If `delivery_column` is set, each delivery is also deduplicated against earlier ones.
        """
        existing_keys = (
            self._identities(years) if years and self.store.has_rows(FACTS) else None
        )
        if delivery_column:
            return filter_first_deliveries(
                sales, FACT_NATURAL_KEY, delivery_column, existing_keys
            )
        if existing_keys is None:
            return sales
        existing_keys = prefilter_history(
            existing_keys, sales, FACT_NATURAL_KEY
        ).distinct()
        return lookup_join(sales, existing_keys, FACT_NATURAL_KEY, "left_anti")

    def append_facts(
        self, txn: Transaction, sales: DataFrame, last_id: int, loaded_at: Column
    ) -> TableWrite:
        """Append sales with resolved dimension keys as facts, assigning IDs above `last_id`.

        For a sale that was pending, `admitted_by` identifies the later delivery it loaded with.
        """
        facts = with_new_ids(sales, "sale_id", last_id).withColumn(
            "loaded_at", loaded_at
        )
        output_df = facts.select(
            *get_column_names(FACTS), "source_file", "line_no", "admitted_by"
        )
        return self._write(txn, FACTS, output_df)

    def _identities(self, years: Sequence[int]) -> DataFrame:
        facts = self.store.read(FACTS)
        if _YEAR in facts.columns:
            facts = facts.filter(col(_YEAR).isNull() | col(_YEAR).isin(*years))
        # Adopted facts are unpartitioned, so a range filter prunes them using Parquet statistics.
        low = (min(years) - 1) * _IDS_PER_YEAR
        high = (max(years) + 1) * _IDS_PER_YEAR
        facts = facts.filter(
            col("date_id").between(low, high) & _partition_year().isin(*years)
        )
        return facts.select(*FACT_NATURAL_KEY)

    def _write(
        self, txn: Transaction, table: str, df: DataFrame, replace: bool = False
    ) -> TableWrite:
        return txn.write(
            table,
            df.withColumn(_YEAR, _partition_year()) if table == FACTS else df,
            replace=replace,
            partition_by=[_YEAR] if table == FACTS else [],
            figures={"last_id": F.max(ID_COLUMNS[table])},
        )


def fact_years() -> Column:
    """Return an aggregate that collects the distinct fact partition years from `date_id`."""
    return collect_set(_partition_year())


def _clear_quarantine(txn: Transaction) -> None:
    for table in (REJECTED_SALES, WAITING_SALES):
        if txn.store.has_rows(table):
            txn.clear(table, txn.store.read(table).schema)


def _partition_year() -> Column:
    return expr(f"date_id div {_IDS_PER_YEAR}")
