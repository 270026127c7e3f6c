"""A quality classifier that needs no labelled data.

Heuristic labellers vote on every document, a label model turns the votes into the chance of being
good, and those chances train a logistic regression on hashed features. The regression is fitted on
shards side by side and their weights are averaged (Mann et al., "Efficient Large-Scale Distributed
Training of Conditional Maximum Entropy Models", 2009), which takes one job instead of one per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, inline, pmod, size, struct, xxhash64

from starlift.llm.expressions import with_struct_fields
from starlift.llm.rows import repartition_if_small
from starlift.llm.weak_labels import (
    LabelModel,
    repeats_at_lag,
    detect_spelling_signals,
    vote_patterns,
)
from starlift.llm.words import Words, hash_words, map_text_chunks, mix_hashes

_EXAMPLE_SCHEMA = "struct<label: double, features: array<int>, values: array<float>>"
_EXAMPLES_PER_SHARD = 2048
_GRADIENT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted `labels` model, and the scorer's `weights`, of which the last is the intercept."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        training_texts: int = 32_768,
        features: int = 1 << 16,
        penalty: float = 3e-4,
    ) -> QualityClassifier:
        """Fit the label model on the votes of all rows, and the scorer on a sample that it labels.

        The sample is drawn by the hash of the text and holds at most about `training_texts`
        distinct texts. `penalty` is the scorer's L2 regularization. Only `text` is read, whole.
        Texts without words teach nothing, and without any other text all weights are 0.
        """
        texts = repartition_if_small(docs.select("text"))
        votes = texts.select(map_text_chunks(vote_patterns, "long").alias("pattern"))
        pattern_counts = dict(votes.groupBy("pattern").count().collect())
        labels = LabelModel.fit(pattern_counts)
        total = max(sum(pattern_counts.values()), 1)

        draw = xxhash64("text")
        shards = math.ceil(min(total, training_texts) / _EXAMPLES_PER_SHARD)
        example = map_text_chunks(
            partial(_build_training_examples, labels, features), _EXAMPLE_SCHEMA
        )
        examples = (
            texts.filter(pmod(draw, total) < training_texts)
            .select(draw.alias("draw"), inline(array(example)))
            .filter(size("features") > 0)
            .dropDuplicates(["draw"])
            .withColumn("shard", pmod(xxhash64("draw"), shards))
        )

        def fit_shard(share: pa.Table) -> pa.Table:
            return _fit_weights(share, features, penalty)

        fitted = examples.groupBy("shard").applyInArrow(
            fit_shard, "feature bigint, weight double"
        )
        averaged = (
            fitted.groupBy("feature").agg(avg("weight").alias("weight")).toArrow()
        )
        weights = np.zeros(features + 1)
        weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
        return cls(labels, weights)

    def classify(self, docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """Add `quality`, the chance of being good, and `kept`, in place of any such columns.

        A null text or one without words has quality 0. Rows are scored one by one and on their
        whole `text` alone, so ids may be null or repeat. A tie with the `threshold` is kept.
        """
        quality = map_text_chunks(partial(_predict_quality, self.weights), "double")
        scored = with_struct_fields(
            repartition_if_small(docs), struct(quality.alias("quality"))
        )
        return scored.withColumn("kept", col("quality") >= threshold)

    def keep_good(self, docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """The rows that `classify` keeps, with just their own columns."""
        boxed = docs.select(struct("*").alias("document"), "text")
        return (
            self.classify(boxed, threshold=threshold)
            .filter("kept")
            .select("document.*")
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _hash_word_features(words: Words, features: int) -> list[np.ndarray]:
    """Three hashed features of each word: itself, its signs of junk, and which words it echoes."""
    distinct, codes = words.encoded()
    owners = words.owners
    signs = detect_spelling_signals(distinct).values()
    shapes = sum(shown.astype(int) << bit for bit, shown in enumerate(signs))

    def hashed(family: int, values: np.ndarray) -> np.ndarray:
        salted = values.astype(np.uint64) + np.uint64(family << 32)
        return (mix_hashes(salted) % np.uint64(features)).view(np.int64)

    return [
        hashed(1, hash_words(distinct))[codes],
        hashed(2, shapes)[codes],
        hashed(3, np.arange(4))[
            repeats_at_lag(codes, owners, 1) + 2 * repeats_at_lag(codes, owners, 2)
        ],
    ]


def _predict_quality(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    per_word = sum(
        weights[family] for family in _hash_word_features(words, len(weights) - 1)
    )
    means = np.bincount(words.owners, per_word, len(texts)) / np.maximum(
        words.counts, 1
    )
    return pa.array(np.where(words.counts > 0, _sigmoid(means + weights[-1]), 0.0))


def _build_training_examples(
    labels: LabelModel, features: int, texts: pa.Array
) -> pa.Array:
    """Each text's posterior label, and the share of its words that have each feature."""
    words = Words.of(texts)
    cells = words.owners * features + np.array(_hash_word_features(words, features))
    cells, counts = np.unique(cells, return_counts=True)
    owners, found = np.divmod(cells, features)
    offsets = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), pa.int32())
    columns = {
        "label": pa.array(labels.posterior(vote_patterns(texts).to_numpy())),
        "features": pa.ListArray.from_arrays(offsets, found.astype(np.int32)),
        "values": pa.ListArray.from_arrays(
            offsets, (counts / words.counts[owners]).astype("f4")
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _fit_weights(examples: pa.Table, features: int, penalty: float) -> pa.Table:
    """Minimize the regularized cross-entropy by Nesterov's method, until the gradient vanishes."""
    examples = examples.sort_by("draw")
    labels = examples["label"].to_numpy()
    lists = examples["features"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    columns = lists.flatten().to_numpy().astype(np.intp)
    values = examples["values"].combine_chunks().flatten().to_numpy().astype(float)
    starts = np.cumsum(lengths) - lengths

    def gradient(weights: np.ndarray) -> np.ndarray:
        log_odds = np.add.reduceat(weights[columns] * values, starts) + weights[-1]
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        slopes = np.bincount(columns, errors.repeat(lengths) * values, features)
        return np.append(slopes, errors.sum()) + penalty * weights

    curvature = (values @ values / len(labels) + 1) / 4 + penalty
    momentum = 1 - 2 / (math.sqrt(curvature / penalty) + 1)
    weights = ahead = np.zeros(features + 1)
    while np.linalg.norm(slope := gradient(ahead)) > _GRADIENT_TOLERANCE:
        before, weights = weights, ahead - slope / curvature
        ahead = weights + momentum * (weights - before)
    return pa.table({"feature": np.arange(features + 1), "weight": ahead})
