import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starlift.llm import jobs
from starlift.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    hash_ngrams,
    select_trusted_documents,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    make_prose,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def reference_quality_metrics(doc_id, text, *_):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_quality_metrics_match_reference(spark):
    phrase = " ".join("abcdefghi")
    filler_words = [f"w{i}" for i in range(42)]
    rows = [
        *EDGE_CASE_ROWS,
        *((10 + seed, make_corrupted_text(seed)) for seed in range(4)),
        *((20 + count, "a " * count) for count in (7, 8, 9, 19, 20)),
        (50, f"{phrase} {' '.join(filler_words)}\n{phrase}"),
        (51, f"{phrase} {' '.join(filler_words[1:])}\t{phrase}"),
        (52, "a\na\n \n \n\n\na\r\na\n<b>"),
    ]
    scored_df = apply_quality_rules(documents(spark, rows, clashing=True), [0.0])
    assert_same_rows(scored_df, [reference_quality_metrics(*row) for row in rows])
    assert all(row["kept"] != row["base_failed"] for row in collect_rows(scored_df))
    assert set(CONFLICTING_COLUMNS) - set(scored_df.columns) == {"Log_Ratio"}


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    rows = [
        (seed, make_prose(seed) if seed < 6 else make_corrupted_text(seed))
        for seed in range(10)
    ]
    docs_df = documents(spark, rows)
    ngrams = dict(docs_df.select("doc_id", hash_ngrams(col("text"), 512)).collect())
    raw_counts = Counter(bucket for buckets in ngrams.values() for bucket in buckets)
    trusted_counts = Counter(bucket for doc_id in range(3) for bucket in ngrams[doc_id])

    def compute_log_ratio(bucket):
        trusted_prob = (trusted_counts[bucket] + 1) / (trusted_counts.total() + 512)
        pseudocount = raw_counts.total() / trusted_counts.total()
        return math.log(
            trusted_prob
            / (
                (raw_counts[bucket] + pseudocount)
                / (raw_counts.total() + 512 * pseudocount)
            )
        )

    log_ratios = fit_log_ratios(docs_df.filter("doc_id < 3"), docs_df, buckets=512)
    scores = dict(
        collect_sorted_tuples(
            apply_quality_rules(docs_df, log_ratios), "doc_id", "log_ratio"
        )
    )
    assert scores == pytest.approx(
        {
            doc_id: sum(map(compute_log_ratio, buckets)) / len(buckets)
            for doc_id, buckets in ngrams.items()
        },
        abs=1e-5,
    )


def test_predictions_match_held_out_labels(spark, medium_data):
    docs_df = jobs.read_documents(spark, medium_data)
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    log_ratios = fit_log_ratios(
        select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0")), docs_df
    )
    scored_df = apply_quality_rules(docs_df, log_ratios).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(scored_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_trusted_documents_are_unique_and_respect_limit(spark):
    docs_df = documents(spark, [(doc_id, "a") for doc_id in range(60)])
    labels_df = spark.range(50).selectExpr(
        "id AS doc_id", "if(id < 40, 1, NULL) AS quality"
    )
    assert select_trusted_documents(docs_df, labels_df.union(labels_df)).count() == 40
    assert select_trusted_documents(docs_df, labels_df, at_most=10).count() == 10


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        fit_log_ratios(empty_df, documents(spark, [(1, "a")]), buckets=4) == [0.0] * 4
    )
    assert (
        apply_quality_rules(
            empty_df, fit_log_ratios(empty_df, empty_df, buckets=4)
        ).count()
        == 0
    )
