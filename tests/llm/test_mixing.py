import math
from collections import Counter

import pytest

from starlift.llm.mixing import plan_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

SOURCE_COUNTS = {"web": 900, "books": 80, None: 20}


@pytest.fixture(scope="module")
def uneven(spark):
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    return documents(
        spark,
        [(i, "w " * (9 + 2 * (i % 2)), source) for i, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mixture(uneven):
    return plan_mixture(uneven, target_entropy=0.7, max_epochs=10, block_tokens=50)


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    weights = dict(collect_sorted_tuples(mixture.weights, "source", "weight"))
    scaled = {
        source: count**mixture.exponent for source, count in SOURCE_COUNTS.items()
    }
    assert weights == pytest.approx(
        {name: scaled[name] / sum(scaled.values()) for name in scaled}
    )
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(
        0.7 * math.log(3)
    )


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(mixture):
    samples = collect_rows(mixture.draws.orderBy("token_offset"))
    for source, quota in collect_sorted_tuples(mixture.weights, "source", "quota"):
        source_samples = [row for row in samples if row["source"] == source]
        total_tokens = 0
        for row in source_samples:
            assert row["token_offset"] == total_tokens
            total_tokens += row["n_tokens"]
        assert abs(total_tokens - quota) <= 5.5
        sample_counts = Counter(row["doc_id"] for row in source_samples).values()
        assert max(sample_counts) - min(sample_counts) <= 1


def test_epochs_are_reshuffled_and_blocks_are_interleaved(mixture):
    samples = sorted(
        collect_rows(mixture.draws),
        key=lambda row: (row["position"], row["token_offset"]),
    )
    first_epoch, second_epoch = (
        [
            row["doc_id"]
            for row in samples
            if (row["source"], row["epoch"]) == ("books", epoch)
        ]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    prefix_counts = Counter(row["source"] for row in samples[:300])
    for source, weight in collect_sorted_tuples(mixture.weights, "source", "weight"):
        assert prefix_counts[source] / 300 == pytest.approx(weight, abs=0.04)


def test_document_counts_match_samples_regardless_of_partitioning(
    uneven, mixture, no_broadcast
):
    replanned = plan_mixture(
        uneven.repartition(5), target_entropy=0.7, max_epochs=10, block_tokens=50
    )
    assert collect_sorted_tuples(
        replanned.documents(uneven), "doc_id"
    ) == collect_sorted_tuples(mixture.draws, "doc_id")


def test_broadcast_join_avoids_shuffling_document_text(uneven, mixture, capsys):
    mixture.documents(uneven).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_budget_cutoff_returns_only_sampled_edge_case_rows(spark):
    rows = [(i or None, "w " * (i % 3), [None, "a"][i % 2]) for i in range(60)] * 2
    docs = documents(spark, rows, clashing=True)
    mixture = plan_mixture(docs, budget=70, block_tokens=25)
    expected = [
        row
        for row in collect_sorted_tuples(mixture.draws, "doc_id", "source")
        for _ in range(2)
    ]
    assert 0 < len(expected) < len(rows)
    assert (
        collect_sorted_tuples(mixture.documents(docs), "doc_id", "source") == expected
    )


def test_max_epochs_caps_upsampling(uneven):
    weights = collect_rows(
        plan_mixture(uneven, target_entropy=1, max_epochs=2, budget=8000).weights
    )
    assert max(row["quota"] / row["source_tokens"] for row in weights) == 2
    assert sum(row["quota"] for row in weights) == pytest.approx(8000, abs=2)
    with pytest.raises(ValueError, match="times the corpus"):
        plan_mixture(uneven, max_epochs=2, budget=20_001)


def test_single_epoch_preserves_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert_same_rows(
        plan_mixture(docs, max_epochs=1).documents(docs), collect_rows(docs)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_corpus_without_tokens_produces_no_samples(spark, rows):
    assert plan_mixture(documents(spark, rows)).draws.count() == 0
