from collections import Counter

import numpy as np
import pytest

from starlift.llm import jobs
from starlift.llm.quality_classifier import QualityClassifier
from starlift.llm.weak_labels import BAD, GOOD, LABELING_FUNCTIONS, LabelModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    make_prose,
    split_words,
)
from tests.support.compare import collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (seed, make_corrupted_text(seed) if seed < 32 else make_prose(seed))
        for seed in range(160)
    ]
    return QualityClassifier.fit(documents(spark, rows + EDGE_CASE_ROWS, clashing=True))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.8, 0.98, len(LABELING_FUNCTIONS))
    is_good = rng.random(3000) < 0.7
    is_correct = rng.random((len(is_good), len(LABELING_FUNCTIONS))) < accuracies
    vote_patterns = np.where(
        is_correct == is_good[:, None], GOOD, BAD
    ) @ 3 ** np.arange(len(LABELING_FUNCTIONS))
    model = LabelModel.fit(Counter(vote_patterns.tolist()))
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert np.mean((model.posterior(vote_patterns) > 0.5) == is_good) > 0.98


def test_classifies_unseen_documents(spark, classifier):
    rows = [
        (seed, make_corrupted_text(seed) if seed < 1020 else make_prose(seed))
        for seed in range(1000, 1060)
    ]
    rows += [
        (2000, "Short."),
        (2001, "Words that the corpus never held are no reason to go."),
    ]
    retained_ids = collect_sorted_tuples(
        classifier.keep_good(documents(spark, rows)), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id, _ in rows if doc_id >= 1020]


def test_rejects_long_document_with_corrupted_suffix(spark, classifier):
    text = (
        make_prose(1, 2000)
        + " "
        + " ".join(make_corrupted_text(4 * seed) for seed in range(200))
    )
    assert classifier.keep_good(documents(spark, [(1, text)])).count() == 0


def test_classifies_all_edge_case_rows(spark, classifier):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    predictions = collect_rows(classifier.classify(docs_df))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(
        (row["quality"] == 0) == (not split_words(row["text"])) for row in predictions
    )
    assert all(
        row["kept"] for row in predictions if len(split_words(row["text"])) > 100
    )
    filtered_df = classifier.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.first()["kept"] == "kept"
    )


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark, [(seed, make_prose(seed, 1 + 5 * seed)) for seed in range(40)]
    )
    assert (
        QualityClassifier.fit(docs_df, training_texts=20).keep_good(docs_df).count()
        == 40
    )


def test_empty_corpus_returns_no_predictions(spark):
    empty_df = documents(spark, [])
    assert QualityClassifier.fit(empty_df).classify(empty_df).count() == 0


def test_predictions_match_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    predictions_df = (
        jobs.classify_quality(spark, medium_data)
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_tuples(predictions_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
