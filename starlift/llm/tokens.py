"""Tokenize documents and split the token ids into pieces for sequence packing."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starlift.llm.rows import repartition_if_small
from starlift.llm.words import Words, iter_chunks, positions_within_groups

ID_BYTES = 4

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_MAX_CACHE_BYTES = 64 << 20
_MAX_CACHE_CHUNKS = 1000
# The cache is scanned once per chunk, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 6 << 20
_TEXTS_PER_CALL = 4096

_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " One Él,\tthree's  4.\n\n(five)\r\n\vSIX\f" + " ".join(
    f"Ab{mark * 2}" for mark in _PUNCTUATION
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `max_length` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only `end_id`. Each row is processed
    independently, so `doc_id` may be null or duplicated. Other columns are ignored.

    `tokenizer_file` is a Hugging Face `tokenizers` file. It is only read on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    cache = _CACHE_SCHEMA.empty_table() if _supports_word_cache(tokenizer) else None
    sc = docs.sparkSession.sparkContext
    encoder = sc.broadcast(SimpleNamespace(tokenizer=tokenizer, cache=cache))
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return texts.mapInArrow(
        partial(_generate_pieces, encoder, end_id, max_length),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check whether token ids can be cached per word.

    A probe text must encode to the same ids as its parts from `_split_trailing_punctuation`. This
    holds for tokenizers that ignore case and whitespace and split on punctuation.
    """
    encode = partial(tokenizer.encode, add_special_tokens=False)
    stems, suffixes = (
        part.to_pylist()
        for part in _split_trailing_punctuation(pa.array(_PROBE_TEXT.split()))
    )
    parts = chain.from_iterable(zip(stems, suffixes))
    return encode(_PROBE_TEXT).ids == [
        token for part in parts for token in encode(part).ids
    ]


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase plain words and split off their trailing punctuation. Other words are unchanged."""
    stems = pc.utf8_rtrim(words, _PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
    suffixes = pc.replace_substring_regex(
        words, f"^[^{_PUNCTUATION}]+", "", max_replacements=1
    )
    return pc.if_else(is_plain, pc.utf8_lower(stems), words), pc.if_else(
        is_plain, suffixes, ""
    )


def _tokenize_texts(
    encoder: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the end offset of each text."""
    if encoder.cache is not None:
        words = Words.of(texts)
        vocabulary, codes = words.encoded()
        word_parts = pa.concat_arrays(
            _split_trailing_punctuation(vocabulary.cast(pa.string()))
        ).dictionary_encode()
        ids = _encode_with_cache(encoder, word_parts.dictionary).take(
            word_parts.indices
        )
        separator = pa.scalar(b"", ids.type)
        ids_by_word = pc.binary_join_element_wise(
            ids[: len(vocabulary)], ids[len(vocabulary) :], separator
        )
        segments = ids_by_word.take(codes)
        text_boundaries = words.offsets[1:]
    else:
        segments = _encode_batch(encoder.tokenizer, texts.fill_null(""))
        text_boundaries = np.arange(len(texts)) + 1
    offsets = np.append(0, np.cumsum(pc.binary_length(segments).to_numpy())) // ID_BYTES
    return (
        np.frombuffer(segments.buffers()[2] or b"", np.uint32, offsets[-1]),
        offsets[text_boundaries],
    )


def _encode_with_cache(encoder: SimpleNamespace, words: pa.Array) -> pa.Array:
    """Encode distinct `words` using the cache. If the cache is full, evict all other words."""
    cache_hits = encoder.cache.filter(pc.is_in(encoder.cache["word"], words))
    cache_misses = words.filter(
        pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
    )
    new_entries = pa.table(
        [cache_misses, _encode_batch(encoder.tokenizer, cache_misses)],
        schema=_CACHE_SCHEMA,
    )
    batch_entries = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
    is_full = (
        encoder.cache.nbytes > _MAX_CACHE_BYTES
        or encoder.cache["word"].num_chunks > _MAX_CACHE_CHUNKS
    )
    encoder.cache = (
        batch_entries if is_full else pa.concat_tables([encoder.cache, new_entries])
    )
    return (
        batch_entries["ids"]
        .combine_chunks()
        .take(pc.index_in(words, batch_entries["word"].combine_chunks()))
    )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    batches = (
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    encodings = chain.from_iterable(
        encode(batch.to_numpy(False).tolist()) for batch in batches
    )
    return pa.array(
        [array("I", encoding.ids).tobytes() for encoding in encodings],
        pa.large_binary(),
    )


def _generate_pieces(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each task has only one core.
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids, end_offsets = _tokenize_texts(encoder.value, chunk["text"])
        ids = np.insert(ids, end_offsets, end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(end_offsets, prepend=0) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_indices = np.arange(len(chunk)).repeat(piece_counts)
        piece_indices = positions_within_groups(piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * max_length, max_length
        )
        byte_offsets = pa.py_buffer(np.append(0, np.cumsum(piece_lengths)) * ID_BYTES)
        buffers = [None, byte_offsets, pa.py_buffer(ids)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": piece_lengths,
                "ids": pieces.cast(pa.binary()),
            }
        )
