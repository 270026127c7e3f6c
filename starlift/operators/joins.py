"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from starlift.workspace import materialize

# A hot key is salted into slices of at most a quarter of an average shuffle partition.
_SALTS_PER_SLOT = 4

# Keys are counted by hash bucket to keep the shuffle small regardless of key cardinality.
_BUCKETS_PER_SLOT = 128

_MIN_BYTES_PER_TASK = 1 << 20

# A hash table cannot spill, and needs many times the on-disk size of its rows in memory.
_HASH_JOIN_BYTES_PER_TASK = 8 << 20

# Bounds the Bloom filter size, in 64-bit words. Each key sets three bits in one word.
_BITMAP_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    compact: bool = False,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key, using null-safe equality.

    The lookup table is broadcast if it passes `fits_broadcast`. Otherwise both sides are shuffled
    and skewed keys are salted: their rows are spread over several partitions and the matching
    lookup rows are replicated to each. If the lookup table is small enough per partition, a
    shuffled hash join avoids the sort. `how` is left, inner, left_semi or left_anti.

    Skew is measured on `keys_from` if given. Pass a cheap scan upstream of `df` so that chained
    lookups do not recompute earlier joins. It affects only partition balance.

    With `compact`, `coalesce_by_size` is applied to the result and shuffled joins use sort-merge.
    """
    lookup_keys = [f"_key_{index}" for index in range(len(on))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(on, lookup_keys)))
    join_conditions = [
        col(left).eqNullSafe(col(right)) for left, right in zip(on, lookup_keys)
    ]
    if fits_broadcast(lookup_df):
        joined_df = df.join(broadcast(lookup_df), join_conditions, how).drop(
            *lookup_keys
        )
        return coalesce_by_size(joined_df) if compact else joined_df

    num_slots = task_slots(df.sparkSession)
    key_type = _common_key_type(df.select(*on), lookup_df.select(*lookup_keys))

    def hash_to_bucket(key_cols: Sequence[str]) -> Column:
        return pmod(_hash_key(key_cols, key_type), num_slots * _BUCKETS_PER_SLOT)

    buckets_df = (df if keys_from is None else keys_from).select(
        hash_to_bucket(on).alias("_bucket")
    )
    skewed_buckets_df = broadcast(
        _find_skewed_buckets(buckets_df, num_slots * _SALTS_PER_SLOT)
    )

    def add_salt(
        side_df: DataFrame, key_cols: Sequence[str], salt: Column
    ) -> DataFrame:
        tagged_df = side_df.join(
            skewed_buckets_df, hash_to_bucket(key_cols) == col("_bucket"), "left"
        )
        return tagged_df.select("*", salt).drop("_bucket", "_slices")

    num_salts = coalesce("_slices", lit(1))
    # Salting by partition id splits even exact duplicates and is deterministic on task retry.
    salted_df = add_salt(df, on, (spark_partition_id() % num_salts).alias("_salt"))
    replicated_df = add_salt(
        lookup_df, lookup_keys, explode(sequence(lit(0), num_salts - 1)).alias("_copy")
    )
    if compact:
        replicated_df = replicated_df.hint("merge")
    elif (
        source_bytes(lookup_df)
        <= _shuffle_partitions(df.sparkSession) * _HASH_JOIN_BYTES_PER_TASK
    ):
        replicated_df = replicated_df.hint("shuffle_hash")
    join_conditions.append(col("_salt") == col("_copy"))
    joined_df = salted_df.join(replicated_df, join_conditions, how).drop(
        *lookup_keys, "_salt", "_copy"
    )
    return coalesce_by_size(joined_df) if compact else joined_df


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of large sources so its own size determines broadcast eligibility."""
    if fits_broadcast(df):
        return df
    return materialize(df, "lookup")


def prefilter_history(
    history_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prune rows of `history_df` that have no match in `batch_df`. Unmatched rows may remain.

    Filtering a large history by a smaller batch at scan time avoids shuffling most of the history.
    If the batch has too many keys to broadcast, a Bloom filter of the keys is used instead.
    """
    if fits_broadcast(history_df):
        return history_df
    if fits_broadcast(batch_df):
        return lookup_join(history_df, batch_df.select(*on).distinct(), on, "left_semi")
    if 2 * source_bytes(batch_df) > source_bytes(history_df):
        return history_df

    key_hash = _hash_key(
        on, _common_key_type(history_df.select(*on), batch_df.select(*on))
    ).alias("_hash")
    word_index = pmod(shiftright("_hash", 18), _BITMAP_WORDS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bitmap_df = (
        batch_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        history_df.select("*", key_hash)
        .join(broadcast(bitmap_df), might_match, "left_semi")
        .drop("_hash")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that `table` reads stays within `spark.sql.autoBroadcastJoinThreshold`.

    The size of the sources bounds any projection or aggregate of them, whereas an estimate of the
    result would be a guess. A source of unknown size, such as a database, never fits.
    """
    return source_bytes(df) <= _broadcast_limit(df.sparkSession)


def source_bytes(df: DataFrame) -> int:
    """Return the total stored size, in bytes, of the sources that `df` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )
    return sum(map(int, sizes))


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce `df` to a partition count based on the size of its sources.

    Shuffle partitions are tuned for a job's largest table. Small tables would otherwise produce
    just as many tasks and files wherever adaptive query execution does not coalesce them.

    `df` must not end in a shuffled hash join, because a task holds the hash table of every
    coalesced partition until it finishes. Use `lookup_join` with `compact=True` instead.
    """
    num_partitions = min(source_bytes(df) // _MIN_BYTES_PER_TASK, 2**31 - 1)
    return df.coalesce(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def task_slots(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    return max(_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _common_key_type(left_df: DataFrame, right_df: DataFrame) -> StructType:
    return left_df.union(right_df).schema.toNullable()


def _hash_key(key_cols: Sequence[str], key_type: StructType) -> Column:
    """Hash the key after casting to `key_type`, as a value's hash depends on its type."""
    return xxhash64(
        *(col(name).cast(field.dataType) for name, field in zip(key_cols, key_type))
    )


def _find_skewed_buckets(buckets_df: DataFrame, total_salts: int) -> DataFrame:
    """Return buckets that need multiple salts (`_slices`). There are fewer than `total_salts`."""
    counts_df = buckets_df.groupBy("_bucket").count()
    row_fraction = col("count") / counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(row_fraction * total_salts).cast("int")
    return counts_df.select("_bucket", num_salts.alias("_slices")).filter(
        col("_slices") > 1
    )


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")
