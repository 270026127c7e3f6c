"""Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1, so that the thresholds
sum to distance - (m - 1). Two fingerprints within the distance are then within the threshold in
at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018). Every
such allocation finds all matching pairs, so each fingerprint uses its lowest-cost allocation, which
avoids hot buckets. Estimates affect only the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starlift.operators.joins import coalesce_by_size

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
# Maximum number of hot buckets whose sizes are sent to every task.
_MAX_HOT_BUCKETS = 1 << 16
_MIN_HOT_BUCKET_SIZE = 8
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _ProbeIndex:
    """Statistics for planning probes. A bucket key is a fingerprint masked to one bit partition."""

    partitions: Sequence[Sequence[int]]
    fingerprints: int
    crowded_keys: np.ndarray
    crowded_sizes: np.ndarray

    def crowding(self, keys: np.ndarray) -> np.ndarray:
        """Return the size of each bucket, or 0 if it is not a hot bucket."""
        if not len(self.crowded_keys):
            return np.zeros(keys.shape)
        indices = np.searchsorted(self.crowded_keys, keys) % len(self.crowded_keys)
        return np.where(
            self.crowded_keys[indices] == keys, self.crowded_sizes[indices], 0
        )

    def costs(
        self, fingerprints: np.ndarray, bits: Sequence[int], distance: int
    ) -> np.ndarray:
        """Estimate probe plus candidate cost for each fingerprint and each threshold from -1 up.

        Hot bucket sizes are looked up at Hamming radius 0 and 1 and assumed to decay at the same
        rate at larger radii. All other buckets are assumed to be uniformly filled.
        """
        keys = fingerprints & _build_bit_mask(bits)
        bucket_sizes = self.crowding(keys)
        neighbor_sizes = self.crowding(
            keys[:, None] ^ _generate_flip_masks(bits, 1)
        ).mean(axis=1)
        decay = np.minimum(neighbor_sizes / np.maximum(bucket_sizes, 1), 1)
        sizes_by_radius = [
            bucket_sizes,
            *(neighbor_sizes * decay**step for step in range(distance)),
        ]
        base_cost = _PROBE_COST + self.fingerprints / 2 ** len(bits)
        costs_by_radius = [
            comb(len(bits), radius) * (base_cost + size)
            for radius, size in enumerate(sizes_by_radius)
        ]
        return np.cumsum([np.zeros(len(fingerprints)), *costs_by_radius], axis=0).T


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    *,
    partitions: int | None = None,
    slice_size: int = 1024,
) -> DataFrame:
    """Return edges (`left`, `right`) spanning the connected components of pairs within `distance`.

    `fingerprints` is a materialized table of distinct `fingerprint` values. `partitions` defaults
    to the lowest-cost number of bit partitions for the row count. Hot buckets are salted into
    slices of about `slice_size`, and each task reduces its verified pairs to a spanning forest.
    """
    n_fingerprints, correlations = _compute_bit_correlations(fingerprints)
    bit_groups = group_correlated_bits(
        correlations, partitions or _choose_partition_count(n_fingerprints, distance)
    )
    keys = (
        col("fingerprint").bitwiseAND(int(_build_bit_mask(bits))) for bits in bit_groups
    )
    entries = fingerprints.select("fingerprint", explode(array(*keys)).alias("key"))

    bucket_sizes = (
        entries.groupBy("key").count().filter(col("count") >= _MIN_HOT_BUCKET_SIZE)
    )
    hot_buckets = (
        bucket_sizes.orderBy(desc("count"), "key")
        .limit(_MAX_HOT_BUCKETS)
        .toArrow()
        .sort_by("key")
    )
    index = _ProbeIndex(
        bit_groups,
        n_fingerprints,
        hot_buckets["key"].to_numpy(),
        hot_buckets["count"].to_numpy(),
    )
    bucket_sizes = broadcast(fingerprints.sparkSession.createDataFrame(hot_buckets))
    n_slices = coalesce(ceil(col("count") / slice_size), lit(1))

    buckets = (
        entries.join(bucket_sizes, "key", "left")
        .groupBy("key", pmod(xxhash64("fingerprint"), n_slices).alias("slice"))
        .agg(collect_list("fingerprint").alias("candidates"))
    )
    probes = (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(_generate_probes, index, distance), "fingerprint bigint, key bigint"
        )
        .join(bucket_sizes, "key", "left")
        .select(
            "fingerprint", "key", explode(sequence(lit(0), n_slices - 1)).alias("slice")
        )
    )
    fingerprint = col("fingerprint")
    neighbors = F.filter(
        "candidates",
        lambda other: (other > fingerprint)
        & (bit_count(fingerprint.bitwiseXOR(other)) <= distance),
    )
    matches = probes.join(buckets.hint("merge"), ["key", "slice"])
    matches = matches.select(fingerprint, neighbors.alias("neighbors")).filter(
        F.size("neighbors") > 0
    )
    return coalesce_by_size(matches).mapInArrow(
        _build_spanning_forest, "left bigint, right bigint"
    )


def group_correlated_bits(correlations: np.ndarray, partitions: int) -> list[list[int]]:
    """Build evenly sized bit partitions by greedily adding the most correlated unassigned bit.

    Correlated bits make some buckets of their partition hot and leave the others nearly empty.
    Unequal thresholds take advantage of this skew.
    """
    weights = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned, groups = list(range(len(weights))), []
    for remaining in range(partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(weights[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(weights[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Find the lowest-cost valid thresholds per partition and fingerprint by dynamic programming.

    `costs[p][f, t + 1]` is the cost of threshold t for fingerprint f in partition p. Threshold t
    uses t + 1 units from a budget of `distance` + 1, all of which must be allocated.
    """
    budget = distance + 1
    row_indices = np.arange(len(costs[0]))
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : spent + 1] + min_costs[:, spent::-1]
            for spent in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(row_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[row_indices, remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes, while narrower ones produce more candidates.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        n_probes = sum(
            comb(width, unit // n_partitions) for unit in range(distance + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, min(max(distance, 1), FINGERPRINT_BITS) + 1), key=estimate_cost)


def _compute_bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""
    pair_counts = fingerprints.select("fingerprint").mapInArrow(
        _count_bit_pairs, "cell bigint, count double"
    )
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for cell, count in pair_counts.groupBy("cell").sum("count").collect():
        cooccurrences.flat[cell] = count
    n_fingerprints = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = cooccurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        n_fingerprints, 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return n_fingerprints, covariances / np.outer(std_devs, std_devs)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of set bits. An extra bit that is always set provides the row count."""
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for batch in batches:
        bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
        bits[:, :FINGERPRINT_BITS] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
        )
        cooccurrences += bits.T @ bits
    yield pa.record_batch(
        {"cell": np.arange(cooccurrences.size), "count": cooccurrences.ravel()}
    )


def _generate_probes(
    index: _ProbeIndex, distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        costs = [index.costs(fingerprints, bits, distance) for bits in index.partitions]
        for bits, thresholds in zip(
            index.partitions, allocate_thresholds(costs, distance)
        ):
            for radius in range(min(thresholds.max(initial=-1), len(bits)) + 1):
                queries = fingerprints[thresholds >= radius]
                flip_masks = _generate_flip_masks(bits, radius)
                n_chunks = queries.size * flip_masks.size // _PROBES_PER_BATCH + 1
                for chunk in np.array_split(queries, n_chunks):
                    keys = (
                        (chunk & _build_bit_mask(bits))[:, None] ^ flip_masks
                    ).ravel()
                    yield pa.record_batch(
                        {"fingerprint": chunk.repeat(flip_masks.size), "key": keys}
                    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest in its component, per batch of adjacency lists."""
    for batch in batches:
        neighbors = batch["neighbors"]
        sources = (
            batch["fingerprint"].to_numpy().repeat(neighbors.value_lengths().to_numpy())
        )
        endpoints = np.concatenate([sources, neighbors.flatten().to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]}
        )


def _build_bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _generate_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every XOR mask that flips exactly `radius` of the given bits."""
    return np.array(
        [_build_bit_mask(subset) for subset in combinations(bits, radius)], np.int64
    )
