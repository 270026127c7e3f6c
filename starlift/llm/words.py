"""Vectorized tokenization and word hashing for batches of texts within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Texts are processed in chunks of about this size to bound memory usage per task.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text i are `flat[offsets[i]:offsets[i + 1]]`."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> Words:
        """Split texts on ASCII whitespace. `lower` affects only A to Z."""
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = tokens.offsets.to_numpy()
        n_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(tokens.values.filter(pa.array(non_empty)), offsets - n_empty_before)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., count - 1 for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress unsigned integers one byte plane at a time, so small values take little space."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    sink = pa.BufferOutputStream()
    sink.write(bytes([width]))
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for byte_plane in (
            values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        ):
            stream.write(byte_plane.tobytes())
            stream.flush()
    return sink.getvalue().to_pybytes()


def decompress_ints(data: bytes) -> np.ndarray:
    """Decode the output of `compress_ints` into the narrowest dtype that fits the values."""
    width = data[0]
    raw = pa.CompressedInputStream(pa.BufferReader(data[1:]), "zstd").read()
    byte_planes = np.frombuffer(raw, np.uint8).reshape(width, -1)
    return np.stack(byte_planes, axis=1).view(f"<u{width}").ravel()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_bytes`. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
    pa.default_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text`."""
    for batch in batches:
        for row_slice in _get_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    # An idle worker would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column in chunks, using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _get_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(col("text").cast("string"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to two chunks to reduce memory usage in both the JVM and Python."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


@contextmanager
def sparingly(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `use_small_batches` and delete shuffle files as soon as each job ends."""
    original_conf = {
        key: spark.conf.get(key)
        for key in (_ARROW_BATCH_BYTES_CONF, _SHUFFLE_CLEANUP_CONF)
    }
    use_small_batches(spark)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]
