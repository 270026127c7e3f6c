"""Quality rules: counts of length and repetition, and likeness to trusted text.

Likeness is the log-likelihood ratio of two multinomials over hashed n-grams, one counted in trusted
text and one in the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Here it is divided by the number of n-grams and held against a threshold, so
nothing is sampled. Only built-in functions run, and judging a document needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starlift.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    let,
    total,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from starlift.llm.rows import repartition_if_small
from starlift.workspace import Scratch

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

# A run of punctuation is a token of its own, so markup counts alike whatever word it sticks to.
_TOKEN_PATTERN = r"[^\s\p{Punct}]++|\p{Punct}++"


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, at_most: int = 500_000
) -> DataFrame:
    """The documents whose `labels` have `quality` 1.

    Of more than `at_most` such ids, that many are drawn by hash. The bound lets the ids be
    broadcast, so the texts are not shuffled.
    """
    ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    draw = pmod(xxhash64("doc_id"), max(ids.count(), 1))
    drawn = ids.filter(draw < 2 * at_most).orderBy(draw, "doc_id").limit(at_most)
    return docs.join(broadcast(drawn), "doc_id", "left_semi")


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, *, buckets: int = 1 << 15, prior: float = 1.0
) -> list[float]:
    """For each bucket of unigrams and bigrams, ln(its share in `trusted` / its share in `raw`).

    Every text of both counts, repeated rows too. Each trusted bucket gets `prior` more n-grams and
    each raw bucket the same share more. If either side has no n-grams, all ratios are 0.
    """
    counts = _count_ngrams_by_bucket(trusted, buckets, "trusted").join(
        _count_ngrams_by_bucket(raw, buckets, "raw"), "bucket", "full"
    )
    ratios = [0.0] * buckets
    with Scratch(raw.sparkSession) as scratch:
        counts, sums = scratch.measure(
            counts.fillna(0), trusted=F.sum("trusted"), raw=F.sum("raw")
        )
        if sums["trusted"] and sums["raw"]:
            expected = col("raw") * (sums["trusted"] / sums["raw"])
            ratio = log((col("trusted") + prior) / (expected + prior))
            for bucket, value in counts.select("bucket", F.round(ratio, 6)).collect():
                ratios[bucket] = value
    return ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], *, threshold: float = -0.3
) -> DataFrame:
    """Add these columns to every row, in place of any with the same names.

    - `n_words`, and `word_chars`, the code points in them
    - `n_symbols`: characters of `SYMBOL`
    - `n_dup_lines`: lines that hold a word and equal an earlier line
    - `n_repeat_words`: words within 8-word windows that occur more than once in the text
    - `base_failed`: under 20 words, or over 30% of them repeated in that way
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams, 0 without any
    - `kept`: not `base_failed`, and `log_ratio` at least `threshold`

    Text like the trusted one scores about 0 in a corpus that is mostly good, hence the negative
    threshold. A null or empty text has zero counts and fails. Rows are judged one by one and on
    their whole `text` alone, so ids may be null or repeat.
    """
    text = text_or_empty()

    def measured(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(
        repartition_if_small(docs), let(split_words(text), measured)
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def hash_ngrams(text: Column, buckets: int) -> Column:
    """The bucket of each token of a text and of each pair of neighboring tokens."""

    def with_pairs(singles: Column) -> Column:
        pairs = transform(
            F.slice(singles, 2, size(singles)),
            lambda second, at: pmod(F.hash(singles[at], second), buckets),
        )
        return concat(singles, pairs)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return let(
        transform(tokens, lambda token: pmod(F.hash(token), buckets)), with_pairs
    )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int, name: str) -> DataFrame:
    hashed = repartition_if_small(docs.select("text")).select(
        hash_ngrams(text_or_empty(), buckets).alias("all")
    )
    # An inner explode would add a filter that hashes every text a second time.
    ngrams = hashed.select(explode_outer("all").alias("bucket")).dropna()
    return ngrams.groupBy("bucket").agg(F.count("*").alias(name))


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # One string reaches the JVM in one call, and the optimizer folds it into a constant array.
    table = split(lit(",".join(map(str, log_ratios))), ",").cast("array<double>")

    def mean(ngrams: Column) -> Column:
        summed = aggregate(
            ngrams, lit(0.0), lambda so_far, bucket: so_far + table[bucket]
        )
        return summed / greatest(size(ngrams), lit(1))

    return let(hash_ngrams(text, len(log_ratios)), mean)


def _count_duplicate_lines(text: Column) -> Column:
    filled = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(filled, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared word for word, but only those whose hashes are equal."""

    def window(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return struct(text.alias("key"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, at: get(starts, at + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS))))

    def counted(hashes: Column) -> Column:
        hashed = transform(
            hashes, lambda key, at: struct(key.alias("key"), at.alias("start"))
        )
        repeated = _find_duplicate_window_starts(
            transform(_find_duplicate_window_starts(hashed), window)
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(let(repeated, covered))

    return let(_hash_windows(words), counted)


def _hash_windows(words: Column) -> Column:
    """A hash of each window, from those of its halves, and theirs likewise down to single words."""

    def of_width(width: int) -> Column:
        if width == 1:
            return transform(words, lambda word: xxhash64(word))

        def joined(halves: Column) -> Column:
            shift = width // 2
            return transform(
                halves, lambda one, at: xxhash64(one, get(halves, at + shift))
            )

        return let(of_width(width - width // 2), joined)

    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    return F.slice(of_width(WINDOW_WORDS), 1, n_windows)


def _find_duplicate_window_starts(windows: Column) -> Column:
    """In order, each `start` whose `key` another window has too."""

    def among(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return (own.key == get(ordered, at - 1).key) | (
                own.key == get(ordered, at + 1).key
            )

        return sort_array(F.filter(ordered, has_twin).start)

    return let(sort_array(windows), among)
