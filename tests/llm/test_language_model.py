import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlift import workspace
from starlift.llm import count_filter, jobs
from starlift.llm.count_filter import ShardedFilter
from starlift.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    make_prose,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

ROWS = [(seed, make_prose(seed % 40)) for seed in range(10, 70)]


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def quantize(count):
    lower_bound = 2 ** (count.bit_length() - 1)
    return math.sqrt(lower_bound * (2 * lower_bound - 1)) if count else 0


def test_base_scores_match_unigram_reference(spark, tmp_path):
    rows = [
        (*row[:2], zlib.crc32(str(row[0]).encode()) % 7 == 2)
        for row in ROWS + EDGE_CASE_ROWS
    ]
    counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokenize(text)
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / denominator)
                for token in tokenize(text)
            ),
        }
        for doc_id, text, held_out in rows
    ]
    docs = documents(spark, ROWS + EDGE_CASE_ROWS, clashing=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores = collect_rows(jobs.score_with_language_model(spark, str(tmp_path)))
    assert_same_rows(scores, expected)
    assert all(-math.inf < row["score"] < 0 for row in scores)


def test_scores_approximate_bigram_reference(spark):
    bigrams = Counter(
        pair for _, text in ROWS for pair in zip(["", *tokenize(text)], tokenize(text))
    )
    unigrams = Counter()
    context_counts = Counter()
    successor_counts = Counter()
    for (context, token), count in bigrams.items():
        unigrams[token] += count
        context_counts[context] += count
        successor_counts[context] += 1

    def bigram_prob(context, token):
        unigram_prob = (quantize(unigrams[token]) + 1) / (
            unigrams.total() + len(unigrams) + 1
        )
        backoff_weight = 0.75 * quantize(successor_counts[context])
        discounted_count = quantize(bigrams[context, token]) - 0.75
        return (discounted_count + backoff_weight * unigram_prob) / quantize(
            context_counts[context]
        )

    docs = documents(spark, ROWS)
    scores = dict(
        collect_sorted_tuples(LanguageModel.fit(docs).score(docs), "doc_id", "score")
    )
    for doc_id, text in ROWS:
        expected = sum(
            map(math.log10, map(bigram_prob, ["", *tokenize(text)], tokenize(text)))
        )
        assert scores[doc_id] == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_singleton_bigram_scores_higher_than_unseen_bigram(spark, max_broadcast_bytes):
    model = LanguageModel.fit(documents(spark, [(1, "red fox"), (2, "blue jay")]))
    docs = documents(spark, [(1, "red fox"), (2, "red jay")])
    scores = model.score(docs, max_broadcast_bytes=max_broadcast_bytes)
    (_, seen), (_, unseen) = collect_sorted_tuples(scores, "doc_id", "score")
    backoff_prob = 0.75 * 2 / 12
    assert seen - unseen == pytest.approx(
        math.log10((0.25 + backoff_prob) / backoff_prob)
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium_data):
    held_out = jobs.score_with_language_model(spark, medium_data).filter("held_out")
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain).first()[0] > 0.1


def test_scores_match_with_and_without_broadcast(spark):
    docs = documents(spark, ROWS + EDGE_CASE_ROWS)
    model = LanguageModel.fit(documents(spark, ROWS), order=3, shard_bytes=2000)
    assert model.counts.n_shards > 8
    assert_same_rows(
        model.score(docs, max_broadcast_bytes=0), collect_rows(model.score(docs))
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_non_broadcast_lookup_shuffles_few_bytes_per_token(spark):
    docs = documents(spark, [(seed, make_prose(seed, 1000)) for seed in range(60)])
    model = LanguageModel.fit(docs)
    tables_before = spark.catalog.listTables()
    bytes_before = get_shuffle_write_bytes(spark)
    scores = model.score(docs, max_broadcast_bytes=0)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before - model.counts.size
        < 8 * model.train_tokens
    )
    assert collect_sorted_tuples(scores) == collect_sorted_tuples(model.score(docs))
    assert spark.catalog.listTables() == tables_before


def test_fit_splits_ngram_shuffle_across_passes(spark, monkeypatch):
    shuffle_bytes = []
    original_write = workspace.written

    def write_and_track_shuffle(rows, path):
        bytes_before = get_shuffle_write_bytes(spark)
        result_df = original_write(rows, path)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return result_df

    monkeypatch.setattr(workspace, "written", write_and_track_shuffle)
    docs = documents(spark, [(seed, make_prose(seed, 1000)) for seed in range(60)])
    LanguageModel.fit(docs, shard_bytes=10_000)
    assert max(shuffle_bytes) < 0.4 * sum(shuffle_bytes)


@pytest.mark.parametrize(("n_shards", "width"), [(1, 1), (7, 3), (1000, 32)])
def test_routes_each_key_to_its_shard_section_exactly_once(n_shards, width):
    random_keys = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64).tolist()
    keys = [*random_keys, *random_keys[:99], *range(40), *range(2**64 - 40, 2**64)]
    partitioner = count_filter.SectionPartitioner(n_shards, width)
    routed_keys = []
    for pass_id in range(count_filter.NUM_PASSES):
        for query in partitioner.questions(
            0, [np.array(keys, np.uint64)], pass_id
        ).to_pylist():
            query_keys, shards = partitioner.keys(query), partitioner.shards(
                query["section"]
            )
            assert all((key >> 2) % n_shards in shards for key in query_keys.tolist())
            routed_keys += query_keys.tolist()
    assert sorted(routed_keys) == sorted(set(keys))


def test_filter_never_underestimates_and_rarely_overestimates(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63 - 1, 40_000) | 1
    counts = np.append(rng.zipf(1.8, 20_000), np.zeros(20_000, int))
    entries = spark.createDataFrame(pa.table({"key": keys, "count": counts})).filter(
        "count > 0"
    )
    estimates = ShardedFilter.build(entries, 10_000).load().counts(keys.view(np.uint64))
    errors = estimates - [quantize(count) for count in counts.tolist()]
    assert errors.min() > -1e-6
    assert np.mean(errors > 1e-6) < 0.01


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = LanguageModel.fit(empty_df)
    assert (
        model.score(empty_df).count()
        == model.score(empty_df, max_broadcast_bytes=-1).count()
        == 0
    )
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
