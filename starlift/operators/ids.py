"""Surrogate key generation without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from starlift.operators.joins import task_slots

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_new_ids(df: DataFrame, id_col: str, above: int) -> DataFrame:
    """Add unique ids greater than `above`, without a shuffle or a counting pass.

    With n partitions, partition p gets every nth id from offset p, so uneven partitions leave gaps.
    Id assignment is nondeterministic: write the result before using it.
    """
    num_partitions = task_slots(df.sparkSession)
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    new_id = row_index * num_partitions + spark_partition_id() + (above + 1)
    return df.coalesce(num_partitions).withColumn(id_col, new_id)
