import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlift.llm import jobs
from starlift.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from starlift.llm.tokens import tokenize_and_split
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support.compare import assert_same_rows, collect_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            metadata = {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": len(chunk),
            }
            yield metadata, struct.pack(f"<{len(chunk)}I", *chunk)


def validate_sequence_lengths(packed_rows):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    return list(end_offsets.values())


def test_best_two_fit_replaces_shortest_piece_with_pair_to_save_sequence():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 3)))
def test_layouts_respect_capacity_and_use_each_piece_once(histogram):
    used_counts = Counter()
    for layout, num_sequences in best_two_fit(histogram, 40):
        assert sum(length * count for length, count in layout.items()) <= 40
        used_counts.update(
            {length: count * num_sequences for length, count in layout.items()}
        )
    assert used_counts == histogram


def test_manifest_covers_all_tokens_of_edge_case_rows(spark):
    edge_case_text = "It's é ́ ΟΔΟΣ 12　x <|endoftext|>y ' s"
    rows = [*EDGE_CASE_ROWS, (8, edge_case_text), (9, "a " * 4095), (10, "a " * 4096)]
    manifest = collect_rows(
        jobs.build_packing_manifest(documents(spark, rows, clashing=True))
    )
    expected = reference_token_chunks(rows, get_tokenizer_path(), 4096)
    assert_same_rows(
        manifest,
        [metadata | {"ids_crc32": zlib.crc32(ids)} for metadata, ids in expected],
    )
    assert max(validate_sequence_lengths(manifest)) == 4096


def test_sequences_round_trip_with_whitespace_preserving_tokenizer(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(seed, "  " + make_prose(seed, 3 * seed)) for seed in range(20)]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), tokenizer_path, end_id=1, max_length=64
        ),
        capacity=64,
    )
    unpacked = [
        (doc_id, row["ids"][4 * start : 4 * end])
        for row in collect_rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 64]
        )
    ]
    expected = [
        (metadata["doc_id"], ids)
        for metadata, ids in reference_token_chunks(rows, tokenizer_path, 64)
    ]
    assert sorted(unpacked) == sorted(expected)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(2000)]
    lengths += [700] * 1000
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed_rows = collect_rows(pack_pieces(pieces_df))
    assert len(validate_sequence_lengths(packed_rows)) <= math.ceil(
        1.005 * sum(lengths) / 4096
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(3)), packed_rows)


def test_placement_of_duplicate_ids_is_stable_across_file_splits(spark):
    session = spark.newSession()
    # Vary the file sizes: Spark reads larger files first unless they are split into ranges.
    padding = "repeat(sha2(string(id), 512), int(id div 10)) AS padding"
    pieces_df = session.range(40, numPartitions=4)
    pieces_df = pieces_df.selectExpr(
        "id", padding, "7 AS doc_id", "0 AS piece", "3 AS length"
    )
    packed_df = pack_pieces(pieces_df, capacity=6)
    expected = collect_rows(packed_df.select("id", "sequence_id", "offset"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert_same_rows(packed_df.select("id", "sequence_id", "offset"), expected)


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 4096"):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA))


def test_empty_input_returns_empty_manifest(spark):
    assert jobs.build_packing_manifest(documents(spark, [])).count() == 0
