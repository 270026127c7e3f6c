"""Pack document pieces into training sequences with the best-two-fit bin packing heuristic.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that
fit. It then replaces the shortest piece with two unpacked pieces whenever that leaves less space.

Pieces of equal length are interchangeable, so the algorithm runs on the length histogram, whose
size depends only on the capacity. Each piece is then assigned a slot by its rank among pieces of
the same length. This packs the corpus globally, avoiding the wasted space of per-shard packing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starlift.llm.rows import locator, with_exclusive_prefix_sum
from starlift.workspace import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "ranks",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, *, capacity: int = 4096, seed: int = 0) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, overwriting those columns if present.

    `pieces` must have a `doc_id`, a `piece` number and a `length`. Other columns are preserved.
    Sequences are numbered from 0 and have no gaps. `seed` determines which pieces of equal length
    are packed together. Duplicate rows are each packed, and ids may be null. Raises ValueError if a
    length is null or outside the range 1 to `capacity`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))

    sort_hash = xxhash64(lit(seed), "doc_id", "piece").alias("draw")
    # Pieces that share an id must keep the same order across task retries.
    tie_breaker = xxhash64(locator(pieces)).alias("tie_breaker")
    nested_pieces = pieces.select(
        struct("*").alias("piece"), "length", sort_hash, tie_breaker
    )
    ranked = with_exclusive_prefix_sum(
        nested_pieces, ["length"], ["draw", "tie_breaker"], lit(1)
    )
    rank = col("before") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length")) & (rank >= 0) & (rank < col("ranks"))
    )
    return ranked.join(broadcast(slots), join_condition).select(
        "piece.*",
        (col("first_sequence") + floor(rank / col("each"))).alias("sequence_id"),
        (col("first_offset") + rank % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each sequence layout, as piece counts by length, and the number of sequences using it.

    A layout is repeated until too few pieces of some length remain. That leaves fewer than half the
    pieces of that length, and fewer than fit in a sequence, so the capacity bounds the number of
    layouts.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        layout = _fill_sequence(unpacked, capacity)
        lengths = np.flatnonzero(layout)[::-1]
        num_sequences = int((unpacked[lengths] // layout[lengths]).min())
        unpacked -= num_sequences * layout
        yield dict(zip(lengths.tolist(), layout[lengths].tolist())), num_sequences


def _fill_sequence(unpacked: np.ndarray, capacity: int) -> np.ndarray:
    remaining, free_space = unpacked.copy(), capacity
    while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
        longest = candidate_lengths[-1]
        count = min(remaining[longest], free_space // longest)
        remaining[longest] -= count
        free_space -= count * longest
    while free_space:
        shortest = np.flatnonzero(unpacked - remaining)[0]
        pair = _find_best_fit_pair(remaining, free_space + shortest)
        if sum(pair) <= shortest:
            break
        remaining[shortest] += 1
        np.subtract.at(remaining, pair, 1)
        free_space -= sum(pair) - shortest
    return unpacked - remaining


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths that best fill `free_space`, or an empty list if no pair fits.

    Ties are broken to save short pieces for later, since they are the easiest to place.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    return [shorter[sums.argmax()], longer[sums.argmax()]] if sums.any() else []


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per layout and length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for layout, num_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in layout.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    count * num_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
