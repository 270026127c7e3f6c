"""A log-frequency Bloom filter: approximate counts of hashed keys, in a few bytes per key.

A count c is quantized to the level 1 + floor(log2 c), and the key is inserted once for each level
up to that. A lookup probes successive levels until the first miss, so it never underestimates a
level and rarely overestimates one (Talbot and Osborne, "Smoothed Bloom Filter Language Models",
2007).

The filter is sharded by key, and Spark builds the shards in parallel. A key is a 62-bit hash and a
two-bit tag. Counts for keys tagged `EXACT_TAG` are stored unquantized alongside the filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    length,
    pmod,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from starlift.llm.words import (
    compress_ints,
    coalesce_batches,
    decompress_ints,
    mix_hashes,
)
from starlift.workspace import materialize

TAG_BITS = 2
EXACT_TAG = 0
# Keys take more space than their source text, so they are shuffled in this many sequential passes.
NUM_PASSES = 2

_TAG_MASK = (1 << TAG_BITS) - 1
# Approximate limit on the filter data that a task loads when the filter is not broadcast.
_SECTION_BYTES = 32 << 20
_SECTIONS_PER_CORE = 4
# Lookup requests are processed in batches of this many bytes.
_LOOKUP_REQUEST_BYTES = 128 << 10

# An insertion sets six bits of one 64-bit block. About one probe in 250 is a false positive.
_BITS_PER_INSERTION = 16
_SINGLE_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = (_SINGLE_BITS[:, None] | _SINGLE_BITS).ravel()
_EXACT_ENTRY_BYTES = 16
_NUM_LEVELS = 63
_LEVEL_SALTS = mix_hashes(np.arange(1, _NUM_LEVELS + 1, dtype=np.uint64))
# A level decodes to the geometric mean of the minimum and maximum counts that it covers.
_LEVEL_COUNT_ESTIMATES = np.sqrt(
    [0.0, *(2.0**level * (2.0 ** (level + 1) - 1) for level in range(_NUM_LEVELS))]
)


@dataclass(frozen=True)
class CountFilter:
    """An in-memory filter covering the shard range `held`, out of `n_shards` shards in total."""

    held: range
    n_shards: int
    blocks: np.ndarray
    exact_keys: np.ndarray
    exact_counts: np.ndarray

    @classmethod
    def of(
        cls, shards: Iterable[Mapping[str, Any]], shard_range: range, n_shards: int
    ) -> CountFilter:
        """Load the rows of a `ShardedFilter` one by one, in any order."""
        blocks = None
        keys = bytearray()
        counts = bytearray()
        for shard in shards:
            shard_blocks = np.frombuffer(shard["blocks"], np.uint64)
            if blocks is None:
                blocks = np.empty((len(shard_range), len(shard_blocks)), np.uint64)
            blocks[shard_range.index(shard["shard"])] = shard_blocks
            keys += shard["exact_keys"]
            counts += shard["exact_counts"]
        keys = np.frombuffer(keys, np.uint64)
        counts = np.frombuffer(counts, np.uint64)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))[
            keys.argsort()
        ]
        keys.sort()
        return cls(shard_range, n_shards, blocks, keys, counts)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is absent."""
        return _decode_counts(keys, self.readings(keys))

    def readings(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for `EXACT_TAG` keys and the level for other keys, or 0 if absent."""
        is_exact = _is_exact(keys)
        encoded_counts = np.zeros(len(keys), np.int64)
        encoded_counts[is_exact] = sorted_lookup(
            self.exact_keys, self.exact_counts, keys[is_exact]
        )
        active_indices = np.flatnonzero(~is_exact)
        keys = keys[active_indices]
        n_blocks = self.blocks.shape[1]
        shard_indices = _compute_shard_ids(keys, self.n_shards) - self.held.start
        first_blocks = shard_indices * n_blocks + _get_first_block_indices(
            keys, n_blocks
        )
        for level in range(_NUM_LEVELS):
            masks = _get_bit_masks(keys, level)
            hits = np.flatnonzero(
                self.blocks.ravel()[level:].take(first_blocks) & masks == masks
            )
            if not hits.size:
                break
            active_indices = active_indices.take(hits)
            keys = keys.take(hits)
            first_blocks = first_blocks.take(hits)
            encoded_counts[active_indices] = level + 1
        return encoded_counts


@dataclass(frozen=True)
class SectionPartitioner:
    """Routes key lookups to a filter of `n_shards` shards, split into sections of `width` shards.

    Each key is encoded as its ordinal among all possible keys, ordered by shard. Once sorted, a
    requester's ordinals form one run per section, and their deltas are much smaller than the keys.
    The same keys always produce the same runs, so responses do not need to include the keys.
    """

    SCHEMA = "asker bigint, section bigint, gaps binary, tags binary"

    n_shards: int
    width: int

    def questions(
        self, requester_id: int, key_batches: Iterable[np.ndarray], pass_index: int
    ) -> pa.Table:
        """Build lookup requests for the distinct keys, with one row per section in this pass."""
        in_pass = np.arange(self.n_shards) // self.width % NUM_PASSES == pass_index
        ordinals = self._distinct(
            keys.compress(in_pass.take(_compute_shard_ids(keys, self.n_shards)))
            for keys in key_batches
        )
        boundaries = self._starts()[self.width :: self.width] << np.uint64(TAG_BITS)
        rows = []
        for section, run in enumerate(
            np.split(ordinals, ordinals.searchsorted(boundaries))
        ):
            if len(run):
                # Keys that differ only in their tags share a delta. An extra bit flags the first.
                deltas = np.diff(run >> np.uint64(TAG_BITS), prepend=np.uint64(0))
                tags = (
                    run.astype(np.uint8) & _TAG_MASK
                    | (deltas > 0).view(np.uint8) << TAG_BITS
                )
                payload = {
                    "gaps": compress_ints(deltas[deltas > 0]),
                    "tags": compress_ints(tags),
                }
                rows.append({"asker": requester_id, "section": section, **payload})
        return pa.Table.from_pylist(rows)

    def keys(self, request: Mapping[str, Any]) -> np.ndarray:
        """Decode the keys in one request row produced by `questions`."""
        tags = decompress_ints(request["tags"])
        shard_offsets = self._starts()
        deltas = np.zeros(len(tags), np.uint64)
        deltas[np.flatnonzero(tags > _TAG_MASK)] = decompress_ints(request["gaps"])
        ordinals = deltas.cumsum()
        shard_ids = shard_offsets.searchsorted(ordinals, "right") - 1
        hashes = (ordinals - shard_offsets[shard_ids]) * np.uint64(
            self.n_shards
        ) + shard_ids.view(np.uint64)
        return hashes << np.uint64(TAG_BITS) | tags & _TAG_MASK

    def answered(
        self, key_batches: Iterable[np.ndarray], responses: pa.Table
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function equivalent to `CountFilter.counts` for the keys in `key_batches`.

        `responses` must cover every request that `questions` produces for these keys.
        """
        ordinals = self._distinct(key_batches)
        runs = responses.sort_by("section")["readings"].to_pylist()
        encoded_counts = np.concatenate([decompress_ints(run) for run in runs])
        return lambda keys: _decode_counts(
            keys, sorted_lookup(ordinals, encoded_counts, self._places(keys))
        )

    def shards(self, section: int) -> range:
        """Return the range of shard ids in a section."""
        return range(self.n_shards)[section * self.width : (section + 1) * self.width]

    def _starts(self) -> np.ndarray:
        """Return each shard's offset: the number of possible hashes in all preceding shards."""
        hashes_per_shard, remainder = divmod(1 << 64 - TAG_BITS, self.n_shards)
        shard_ids = np.arange(self.n_shards, dtype=np.uint64)
        return shard_ids * np.uint64(hashes_per_shard) + np.minimum(
            shard_ids, remainder
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys >> np.uint64(TAG_BITS)).view(np.int64)
        local_offsets = hashes // self.n_shards
        ordinals = self._starts().take(
            hashes - local_offsets * self.n_shards
        ) + local_offsets.view(np.uint64)
        return ordinals << np.uint64(TAG_BITS) | keys & np.uint64(_TAG_MASK)

    def _distinct(self, key_batches: Iterable[np.ndarray]) -> np.ndarray:
        """Return the sorted, deduplicated ordinals of all the keys."""
        ordinals = np.concatenate([self._places(keys) for keys in key_batches])
        ordinals.sort()
        is_first = np.ones(len(ordinals), bool)
        is_first[1:] = ordinals[1:] != ordinals[:-1]
        return ordinals[is_first]


@dataclass(frozen=True)
class ShardedFilter:
    """A materialized table with one row per `shard`, and its total in-memory size in bytes."""

    shards: DataFrame
    n_shards: int
    size: int

    @classmethod
    def build(cls, entries: DataFrame, shard_bytes: int) -> ShardedFilter:
        """Build a filter sized for `entries`, each with a distinct `key` and a positive `count`."""
        is_exact = pmod("key", 1 << TAG_BITS) == EXACT_TAG
        levels = when(~is_exact, length(F.bin("count")))
        n_insertions, n_exact = entries.agg(
            zeroifnull(F.sum(levels)), count_if(is_exact)
        ).first()
        n_blocks = math.ceil(n_insertions * _BITS_PER_INSERTION / 64)
        size_bytes = 8 * n_blocks + _EXACT_ENTRY_BYTES * n_exact
        n_shards = size_bytes // shard_bytes + 1

        shard_ids = entries.sparkSession.range(n_shards).toDF("shard")
        sharded_entries = entries.withColumn("shard", _shard_id_column(n_shards))

        def build_shards_for_pass(pass_index: int) -> DataFrame:
            in_pass = col("shard") % NUM_PASSES == pass_index
            grouped_ids, grouped_entries = (
                df.filter(in_pass).groupBy("shard")
                for df in (shard_ids, sharded_entries)
            )
            shards = grouped_ids.cogroup(grouped_entries).applyInArrow(
                partial(_build_shard, n_blocks // n_shards + 1),
                "shard bigint, blocks binary, exact_keys binary, exact_counts binary",
            )
            return materialize(shards, "filter")

        shards_by_pass = map(build_shards_for_pass, range(min(NUM_PASSES, n_shards)))
        return cls(reduce(DataFrame.union, shards_by_pass), n_shards, size_bytes)

    def load(self) -> CountFilter:
        """Load the whole filter into driver memory. Check `size` first."""
        return CountFilter.of(
            self.shards.toLocalIterator(), range(self.n_shards), self.n_shards
        )

    def sections(self) -> SectionPartitioner:
        """Return a partitioner whose sections fit in a task and keep every core busy."""
        n_cores = self.shards.sparkSession.sparkContext.defaultParallelism
        target_sections = max(
            self.size // _SECTION_BYTES + 1, NUM_PASSES * _SECTIONS_PER_CORE * n_cores
        )
        return SectionPartitioner(
            self.n_shards, math.ceil(self.n_shards / target_sections)
        )

    def answer(
        self, sections: SectionPartitioner, requests: DataFrame, pass_index: int
    ) -> DataFrame:
        """Shuffle the `requests` of one pass to their sections and look up `readings` for each.

        A task loads one section at a time and streams through the requests for it.
        """
        shards = self.shards.withColumn("section", floor(col("shard") / sections.width))
        shards = shards.filter(col("section") % NUM_PASSES == pass_index)
        schema = "asker bigint, section bigint, readings binary"
        return (
            requests.unionByName(shards, allowMissingColumns=True)
            .repartition("section")
            .sortWithinPartitions("section", isnotnull("asker"))
            .mapInArrow(partial(_serve_lookups, sections), schema)
        )


def sorted_lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted `keys` and return its value, or 0 if it is absent."""
    result = np.zeros(len(query_keys), values.dtype)
    if len(keys):
        # Sorted queries follow similar binary search paths, which improves CPU cache locality.
        # Approximate order is enough, so pack the positions into the low bits: faster than argsort.
        position_mask = np.uint64((1 << len(query_keys).bit_length()) - 1)
        positions = np.arange(len(query_keys), dtype=np.uint64)
        order = (np.sort(query_keys & ~position_mask | positions) & position_mask).view(
            np.int64
        )
        query_keys = query_keys.take(order)
        indices = keys.searchsorted(query_keys)
        result[order] = values.take(indices, mode="clip") * (
            keys.take(indices, mode="clip") == query_keys
        )
    return result


def _shard_id_column(n_shards: int) -> Column:
    return shiftrightunsigned("key", TAG_BITS) % n_shards


def _compute_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    # Integer division is several times faster than modulo in NumPy.
    hashes = (keys >> np.uint64(TAG_BITS)).view(np.int64)
    return hashes - hashes // n_shards * n_shards


def _is_exact(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(_TAG_MASK) == EXACT_TAG


def _decode_counts(keys: np.ndarray, encoded_counts: np.ndarray) -> np.ndarray:
    encoded_counts = encoded_counts.astype(np.int64, copy=False)
    return np.where(
        _is_exact(keys),
        encoded_counts,
        _LEVEL_COUNT_ESTIMATES.take(encoded_counts, mode="clip"),
    )


def _get_first_block_indices(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return the block index of each key's first level within its shard.

    Later levels use consecutive blocks, which keeps probing cheap.
    """
    block_indices = (mix_hashes(keys) >> np.uint64(32)) * np.uint64(
        n_blocks - _NUM_LEVELS
    ) >> np.uint64(32)
    return block_indices.view(np.int64)


def _get_bit_masks(keys: np.ndarray, level: int) -> np.ndarray:
    """Return the bit mask that each key sets in its block for `level`."""
    hashes = mix_hashes(keys + _LEVEL_SALTS[level]).view(np.int64)
    index_mask = len(_BIT_PAIRS) - 1
    pair_1, pair_2, pair_3 = (
        _BIT_PAIRS.take(hashes >> shift & index_mask) for shift in (0, 16, 32)
    )
    return pair_1 | pair_2 | pair_3


def _build_shard(n_blocks: int, number: pa.Table, entries: pa.Table) -> pa.Table:
    keys, counts = (
        entries[name].to_numpy().view(np.uint64) for name in ("key", "count")
    )
    is_exact = _is_exact(keys)
    blocks = np.zeros(n_blocks + _NUM_LEVELS, np.uint64)
    active_indices = np.flatnonzero(~is_exact)
    first_blocks = _get_first_block_indices(keys, len(blocks))
    for level in range(_NUM_LEVELS):
        active_indices = active_indices[counts[active_indices] >= 1 << level]
        np.bitwise_or.at(
            blocks,
            first_blocks[active_indices] + level,
            _get_bit_masks(keys[active_indices], level),
        )
    arrays = {
        "blocks": blocks,
        "exact_keys": keys[is_exact],
        "exact_counts": counts[is_exact],
    }
    columns = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": number["shard"], **columns})


def _serve_lookups(
    sections: SectionPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_group_key(row: pa.RecordBatch) -> tuple[int, bool]:
        return row["section"][0].as_py(), row["asker"][0].is_valid

    rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for (section, is_request), group in groupby(rows, get_group_key):
        if not is_request:
            shards = (row.to_pylist()[0] for row in group)
            section_filter = CountFilter.of(
                shards, sections.shards(section), sections.n_shards
            )
            continue
        for requests in coalesce_batches(group, _LOOKUP_REQUEST_BYTES):
            key_batches = [sections.keys(request) for request in requests.to_pylist()]
            split_indices = np.cumsum([len(keys) for keys in key_batches])[:-1]
            encoded_counts = np.split(
                section_filter.readings(np.concatenate(key_batches)), split_indices
            )
            payloads = pa.array([compress_ints(chunk) for chunk in encoded_counts])
            responses = requests.select(["asker", "section"]).append_column(
                "readings", payloads
            )
            yield from responses.combine_chunks().to_batches()
