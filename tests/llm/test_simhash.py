import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starlift.llm import jobs
from starlift.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from starlift.llm.simhash import find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    make_prose,
    split_words,
)
from tests.support.compare import assert_same_rows


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicates_match_brute_force(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (8, "Two words"), (9, "two\nWORDS")]
    for seed in range(5):
        text = make_prose(seed, 600)
        rows += [
            (100 * seed + 20 - num_edits, text + " more" * num_edits)
            for num_edits in range(8)
        ]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    unique_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    components = connected_components(
        unique_fingerprints, find_pairs_within_distance(unique_fingerprints, 3)
    )
    assert max(map(len, components.values())) > 2
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        }
        for doc_id, fingerprint in fingerprints
    ]
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(jobs.find_near_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (1, None), (5, 4)]
)
def test_spanning_edges_preserve_components_in_skewed_buckets(
    spark, no_broadcast, distance, partitions
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(24) << 20 for _ in range(300)}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
            fingerprint ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.add(fingerprint)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = find_spanning_edges(
        fingerprints_df, distance, partitions=partitions, slice_size=4
    ).collect()
    assert connected_components(signed, edges) == connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_allocates_minimum_cost_thresholds_covering_distance():
    marginal_costs = np.random.default_rng(0).exponential(size=(3, 50, 5)) ** 4
    marginal_costs[:, :, 0] = 0
    costs = marginal_costs.cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 1
    ]
    for row, actual in enumerate(allocate_thresholds(list(costs), 3).T.tolist()):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, np.add(allocation, 1)].sum(),
        )
        assert tuple(actual) == expected


def test_groups_correlated_bits_together():
    group_ids = np.arange(12) % 3
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.01), 3
    )
    assert sorted(groups) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
