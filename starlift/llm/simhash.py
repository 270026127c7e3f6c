"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, nvl

from starlift.llm.hamming import find_spanning_edges
from starlift.llm.rows import (
    apply_dedup_decisions,
    locator,
    dedup_sort_key,
    repartition_if_small,
    stored,
)
from starlift.llm.words import Words, map_text_chunks, positions_within_groups
from starlift.operators.components import connected_components
from starlift.operators.joins import coalesce_by_size, lookup_join
from starlift.workspace import Scratch, materialize

HASH_SEED = 42


def compute_simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full `text` as a signed 64-bit integer.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces; a text with fewer than
    `shingle_words` words is a single shingle. A bit is 1 if it is set in the XXH64 of more than
    half the shingles, including duplicates. A text with no words has fingerprint 0.
    """
    return map_text_chunks(partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id`, `kept` and `locator`.

    Fingerprints within a Hamming distance of `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Exactly one
    row per component is `kept`, even if that id or the entire row is duplicated. Null and empty
    texts are grouped like any other. Other columns are ignored.
    """
    docs = stored(docs)
    located_docs = repartition_if_small(docs.select("doc_id", "text", locator(docs)))
    fingerprints = located_docs.select(
        "doc_id", "locator", compute_simhash(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = dedup_sort_key("fingerprint")

    with Scratch(docs.sparkSession) as scratch:
        # Deduplicate fingerprints first, so large groups of exact duplicates cannot skew the search.
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("keeper"), count("*")
        )
        distinct = scratch.keep(
            coalesce_by_size(distinct.toDF("fingerprint", "keeper", "copies"))
        )
        # Materialize the edges so that no task needs two Python workers at once.
        edges = scratch.keep(find_spanning_edges(distinct, max_distance))
        components = connected_components(edges, scratch)
        nodes = distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        duplicates = coalesce_by_size(
            nodes.filter(isnotnull("component") | (col("copies") > 1))
        )
        duplicates = scratch.keep(
            duplicates.withColumn("component", nvl("component", "fingerprint"))
        )
        min_keys = duplicates.groupBy("component").agg(F.min("keeper").alias("keeper"))
        members = duplicates.select("fingerprint", "component")
        canonical_keys = lookup_join(members, min_keys, ["component"], compact=True)
        canonical_keys = materialize(canonical_keys.drop("component"), "keepers")

    canonical_key = coalesce("keeper", sort_key)
    return lookup_join(fingerprints, canonical_keys, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key.locator == col("locator")).alias("kept"),
        "locator",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per component, as chosen by `find_near_duplicate_groups`, with all its columns."""
    docs = stored(docs)
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return apply_dedup_decisions(docs, groups)


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, lower=True)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_indices = np.arange(len(texts)).repeat(shingle_counts)
    starts = words.offsets[doc_indices] + positions_within_groups(shingle_counts)
    hashes = _hash_spans(
        words.flat, starts, np.minimum(starts + width, words.offsets[doc_indices + 1])
    )

    # A histogram of each byte's values gives the counts for eight bits in one pass.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _hash_spans(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each [start, end) span of words. Words are joined once, so each span is a byte slice."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    byte_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
    spans = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    return np.array(
        [digest(joined[start:end], HASH_SEED) for start, end in spans], "<u8"
    )
