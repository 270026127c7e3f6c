"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Text is tokenized into words, with A to Z lowercased, followed by an end token. Tokens are
identified by their hashes. Unigrams use add-one smoothing, and higher-order n-grams use interpolated
absolute discounting with the standard discount D of 0.75 (Ney, Essen and Kneser, 1994):

    P(w | h) = (max(count(h w) - D, 0) + D * successors(h) * P(w | shorter h)) / total(h)

`total(h)` is the sum of `count(h w)` over all w, and `successors(h)` is the number of distinct w.
The filter stores every n-gram and history without pruning. An unseen history backs off to the next
lower order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    pmod,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from starlift.llm.count_filter import (
    EXACT_TAG,
    NUM_PASSES,
    TAG_BITS,
    CountFilter,
    SectionPartitioner,
    ShardedFilter,
)
from starlift.llm.rows import repartition_if_small
from starlift.llm.words import (
    CHUNK_BYTES,
    Words,
    compress_ints,
    coalesce_batches,
    hash_words,
    iter_chunks,
    decompress_ints,
    mix_hashes,
    sparingly,
)
from starlift.operators.joins import task_slots
from starlift.workspace import Scratch, materialize

# Tags for the type of count a key stores. `_OWN` is the count of the token or n-gram itself.
_OWN, _TOTAL, _SUCCESSORS = 1, 2, 3
_DISCOUNT = 0.75
# Lookups are deduplicated across this many bundles, so a common n-gram is requested only once.
_BUNDLES_PER_REQUESTER = 8
# Words never contain whitespace, so none can collide with the end token.
_END_TOKEN = "\n"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_BUNDLES_SCHEMA = "doc_ids array<bigint>, hashes binary, codes binary, starts binary"


@dataclass(frozen=True)
class _TokenBatch:
    """Dictionary-encoded texts: `distinct` token hashes, `codes` into them, and text `starts`."""

    distinct: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        words = Words.of(texts, lower=True)
        distinct, codes = words.encoded()
        hashes = np.append(hash_words(distinct), hash_words(pa.array([_END_TOKEN])))
        codes = np.insert(codes, words.offsets[1:], len(distinct))
        return cls(
            hashes << np.uint64(TAG_BITS),
            codes,
            words.offsets[:-1] + np.arange(len(texts)),
        )

    @classmethod
    def of_bundles(cls, bundles: pa.Table) -> Iterator[_TokenBatch]:
        """Deserialize a token batch from each row produced by `_build_token_bundles`."""
        for bundle in bundles.drop_columns("doc_ids").to_pylist():
            codes, starts = (
                decompress_ints(bundle[name]).astype(int)
                for name in ("codes", "starts")
            )
            yield cls(np.frombuffer(bundle["hashes"], np.uint64), codes, starts)

    def keys(self, order: int) -> np.ndarray:
        """Return every filter key that scoring may look up."""
        keys = [_tag_hashes(self.distinct, tag) for tag in (EXACT_TAG, _OWN)]
        for histories, _, ngrams in self.ngrams(order):
            keys += [_tag_hashes(histories, tag) for tag in (_TOTAL, _SUCCESSORS)]
            keys.append(_tag_hashes(ngrams, _OWN))
        return np.concatenate(keys)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield history hashes, per-token history codes and n-gram hashes for n from 2 to `order`.

        An n-gram hash is its history hash XOR a short token hash, which reduces shuffle size.
        """
        lower_order, codes = self.distinct, self.codes
        suffixes = (
            np.maximum(lower_order >> np.uint64(32), 1) << np.uint64(TAG_BITS)
        ).take(codes)
        for length in range(2, order + 1):
            # The last history represents the start of a text.
            histories = mix_hashes(
                np.append(lower_order, np.uint64(length))
            ) << np.uint64(TAG_BITS)
            history_codes = np.roll(codes, 1)
            history_codes[self.starts] = len(lower_order)
            ngrams = histories.take(history_codes) ^ suffixes
            yield histories, history_codes, ngrams
            if length < order:
                codes, lower_order = pd.factorize(ngrams)


@dataclass(frozen=True)
class _Scorer:
    """The model parameters and scoring logic that tasks need in addition to the counts."""

    order: int
    train_tokens: int
    vocabulary: int

    def __call__(
        self,
        doc_ids: pa.Array,
        tokens: _TokenBatch,
        get_counts: Callable[[np.ndarray], np.ndarray],
    ) -> pa.RecordBatch:
        denominator = self.train_tokens + self.vocabulary + 1
        exact_counts = get_counts(_tag_hashes(tokens.distinct, EXACT_TAG))[tokens.codes]
        counts = np.minimum(
            get_counts(_tag_hashes(tokens.distinct, _OWN)), self.train_tokens
        )[tokens.codes]
        probs = (counts + 1) / denominator
        for histories, codes, ngrams in tokens.ngrams(self.order):
            total = get_counts(_tag_hashes(histories, _TOTAL))[codes]
            successors = np.clip(
                get_counts(_tag_hashes(histories, _SUCCESSORS))[codes], 1, total
            )
            # An n-gram is no more frequent than its parts, which rules out most false positives.
            counts = np.minimum(counts, total)
            nonzero = np.flatnonzero(counts)
            counts[nonzero] = np.minimum(
                counts[nonzero], get_counts(_tag_hashes(ngrams[nonzero], _OWN))
            )
            smoothed = (
                np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * successors * probs
            )
            np.divide(smoothed, total, out=probs, where=total > 0)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(tokens.starts, append=len(tokens.codes)),
                "n_known": np.add.reduceat(
                    exact_counts > 0, tokens.starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + 1) / denominator), tokens.starts
                ),
                "score": np.add.reduceat(np.log10(probs), tokens.starts),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model: its `order`, training token count, vocabulary size and count filter."""

    order: int
    train_tokens: int
    vocabulary: int
    counts: ShardedFilter

    @classmethod
    def fit(
        cls, docs: DataFrame, *, order: int = 2, shard_bytes: int = 1 << 20
    ) -> LanguageModel:
        """Count the n-grams in the full `text` of every row, including duplicates, without pruning.

        A null or empty text contributes one end token. If `docs` is empty, every token has
        probability 1. `docs` is scanned more than once.
        """
        texts = repartition_if_small(docs.select(col("text").cast("string")))
        is_unigram = pmod("key", 1 << TAG_BITS) == EXACT_TAG
        with Scratch(docs.sparkSession) as scratch, sparingly(docs.sparkSession):
            parts = (
                _build_filter_entries(_count_ngrams(texts, order, part))
                for part in range(NUM_PASSES)
            )
            entries = reduce(DataFrame.union, map(scratch.keep, parts))
            stats = (
                entries.where(is_unigram)
                .agg(zeroifnull(F.sum("count")), F.count("*"))
                .first()
            )
            return cls(order, *stats, ShardedFilter.build(entries, shard_bytes))

    def score(
        self, docs: DataFrame, *, max_broadcast_bytes: int = 128 << 20
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the full text under the model. `base_score` is the same
        measure using exact unigram counts with add-one smoothing, and `n_known` counts the tokens
        seen in training. A null or empty text is scored as a single end token. Rows are scored
        independently, so ids may be null or duplicated. Other columns are ignored.

        A filter of at most `max_broadcast_bytes` is broadcast, and every Python worker holds a
        copy. For a larger filter, lookups are shuffled to its shards instead, with identical scores.
        That requires permission to create a table in the session's catalog; the table is dropped
        immediately afterwards.
        """
        docs = repartition_if_small(
            docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        )
        scorer = _Scorer(self.order, self.train_tokens, self.vocabulary)
        if self.counts.size <= max_broadcast_bytes:
            broadcast_filter = docs.sparkSession.sparkContext.broadcast(
                vars(self.counts.load())
            )
            scores = docs.mapInArrow(
                partial(_score_with_broadcast, scorer, broadcast_filter), _SCORES_SCHEMA
            )
            with sparingly(docs.sparkSession):
                scores = materialize(scores, "scores")
            broadcast_filter.destroy()
            return scores

        with Scratch(docs.sparkSession) as scratch, sparingly(docs.sparkSession):
            requester_id = expr(
                f"monotonically_increasing_id() div {_BUNDLES_PER_REQUESTER}"
            )
            bundles = docs.mapInArrow(_build_token_bundles, _BUNDLES_SCHEMA).withColumn(
                "asker", requester_id
            )
            bundles = scratch.keep_by(bundles, "asker", task_slots(docs.sparkSession))
            return materialize(
                _score_with_sharded_lookup(scorer, self.counts, bundles, scratch),
                "scores",
            )


def _tag_hashes(hashes: np.ndarray, tag: int) -> np.ndarray:
    return hashes | np.uint64(tag)


def _count_ngrams(texts: DataFrame, order: int, part: int) -> DataFrame:
    """Return the count `n` of each n-gram whose history is in partition `part` of `NUM_PASSES`."""
    partial_counts = texts.mapInArrow(
        partial(_extract_ngrams, order, part), "history bigint, ending int, n bigint"
    )
    return partial_counts.groupBy("history", "ending").agg(F.sum("n").alias("n"))


def _extract_ngrams(
    order: int, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per chunk. A unigram has its own hash as `history` and 0 as `ending`."""

    def in_partition(histories: np.ndarray) -> np.ndarray:
        return (histories >> np.uint64(TAG_BITS)) % NUM_PASSES == part

    names = ["history", "ending", "n"]
    for chunk in iter_chunks(batches):
        tokens = _TokenBatch.of(chunk["text"])
        selected = in_partition(tokens.distinct)
        unigrams = tokens.distinct.view(np.int64)[selected]
        counts = np.bincount(tokens.codes)[selected]
        yield pa.record_batch(
            [unigrams, np.zeros(len(unigrams), np.int32), counts], names
        )
        for histories, codes, ngrams in tokens.ngrams(order):
            selected = np.flatnonzero(in_partition(histories).take(codes))
            codes = codes.take(selected).astype(np.int64)
            suffixes = (histories.take(codes) ^ ngrams.take(selected)).view(
                np.int64
            ) >> TAG_BITS
            # Sorting groups equal histories into runs, which compress very well in the shuffle.
            pairs, counts = np.unique(codes << 32 | suffixes, return_counts=True)
            history_runs = histories.view(np.int64).take(pairs >> 32)
            yield pa.record_batch([history_runs, pairs.astype(np.int32), counts], names)


def _build_filter_entries(ngram_counts: DataFrame) -> DataFrame:
    """Build the `key` and `count` of every filter entry from the count `n` of each n-gram."""
    history = col("history")
    n = col("n")
    is_unigram = col("ending") == 0

    def to_entries(
        df: DataFrame, hash_col: Column, counts_by_tag: dict[int, Column]
    ) -> DataFrame:
        pairs = (
            struct(hash_col.bitwiseOR(tag).alias("key"), count.alias("count"))
            for tag, count in counts_by_tag.items()
        )
        return df.select(inline(array(*pairs))).where(col("count") > 0)

    suffix = shiftleft(col("ending").bitwiseAND(0xFFFF_FFFF), TAG_BITS)
    ngram_entries = to_entries(
        ngram_counts,
        history.bitwiseXOR(suffix),
        {EXACT_TAG: when(is_unigram, n), _OWN: n},
    )
    # Both union branches reuse one shuffle, as long as none of their filters can be pushed below it.
    history_stats = ngram_counts.groupBy(history).agg(
        F.sum(when(~is_unigram, n)).alias("total"),
        count_if(~is_unigram).alias("successors"),
    )
    history_counts = {_TOTAL: col("total"), _SUCCESSORS: col("successors")}
    return ngram_entries.union(to_entries(history_stats, history, history_counts))


def _score_with_broadcast(
    scorer: _Scorer, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield scorer(
            chunk["doc_id"],
            _TokenBatch.of(chunk["text"]),
            CountFilter(**shared.value).counts,
        )


def _build_token_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize document ids and tokens, with one or two chunks of documents per output row."""
    for docs in coalesce_batches(iter_chunks(batches), CHUNK_BYTES):
        tokens = _TokenBatch.of(docs["text"].combine_chunks())
        doc_ids = pa.ListArray.from_arrays(
            [0, len(docs)], docs["doc_id"].combine_chunks()
        )
        compressed = {
            "codes": [compress_ints(tokens.codes)],
            "starts": [compress_ints(tokens.starts)],
        }
        yield pa.record_batch(
            {"doc_ids": doc_ids, "hashes": [tokens.distinct.tobytes()], **compressed}
        )


def _score_with_sharded_lookup(
    scorer: _Scorer, count_filter: ShardedFilter, bundles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Score the bucketed `bundles`, shuffling only lookup requests, filter shards and responses."""
    partitioner = count_filter.sections()

    def iter_keys(group: pa.Table) -> Iterator[np.ndarray]:
        return (tokens.keys(scorer.order) for tokens in _TokenBatch.of_bundles(group))

    def run_lookup_pass(part: int) -> DataFrame:
        def build_requests(group: pa.Table) -> pa.Table:
            return partitioner.questions(
                group["asker"][0].as_py(), iter_keys(group), part
            )

        requests = bundles.groupBy("asker").applyInArrow(
            build_requests, SectionPartitioner.SCHEMA
        )
        return scratch.keep(count_filter.answer(partitioner, requests, part))

    def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        get_counts = partitioner.answered(iter_keys(group), responses)
        id_token_pairs = zip(group["doc_ids"], _TokenBatch.of_bundles(group))
        return pa.Table.from_batches(
            [scorer(ids.values, tokens, get_counts) for ids, tokens in id_token_pairs]
        )

    responses = reduce(DataFrame.union, map(run_lookup_pass, range(NUM_PASSES)))
    return (
        bundles.groupBy("asker")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
