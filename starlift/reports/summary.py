"""A summary table of base measures, updated incrementally without rescanning old facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starlift.reports.star import BASE_MEASURES, Star, sum_by
from starlift.sources.store import TableStore


class RunningTotals:
    """Running totals of the base measures per group, with a count of contributing `batches`."""

    def __init__(self, store: TableStore, table: str, by: Sequence[str]):
        self.store = store
        self.table = table
        self.by = by

    def merge(self, batch_id: str, new_facts: Star) -> bool:
        """Merge a batch of facts into the totals. Return False if `batch_id` was already applied.

        The totals and the batch id are committed atomically, so retries are idempotent.
        """
        commit_label = f"{self.table}:{batch_id}"
        if commit_label in self.store.commits():
            return False
        totals = new_facts.totals(self.by).withColumn("batches", lit(1))
        if self.store.has_rows(self.table):
            totals = sum_by(
                totals.unionByName(self.read()), self.by, [*BASE_MEASURES, "batches"]
            )
        with self.store.transaction(commit_label) as txn:
            txn.write(
                self.table,
                totals.withColumn("batches", col("batches").cast("int")),
                replace=True,
            )
        return True

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.store.read(self.table)
