"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves the input schema, including any extra columns regardless of their names. Text is
never truncated, and empty input produces empty output.

Stages that run Python code limit the session's Arrow batch size to a few megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlift.llm.exact_dedup import drop_exact_duplicates
from starlift.llm.jobs import pack_tokens, read_documents
from starlift.llm.mixing import plan_mixture
from starlift.llm.quality_classifier import QualityClassifier
from starlift.llm.simhash import drop_near_duplicates
from starlift.llm.words import use_small_batches
from starlift.workspace import new_temp_path, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop the documents it rejects.

    Null texts and texts with no words are rejected. Only the text is scored, so duplicate rows get
    the same result and other columns may be null.
    """
    use_small_batches(spark)
    return QualityClassifier.fit(docs).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty.

    Keeps the row with the smallest id (nulls last). Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Null texts and texts with no words form one cluster.

    Keeps the row with the smallest id (nulls last). Identical rows are reduced to one.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Null is treated as a separate source, and sources with no words are excluded. Rows that share a
    source and an id, including a null id, are sampled together.
    """
    return plan_mixture(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return one row per chunk.

    Each chunk has its token `ids`, its `sequence_id` and its `offset` within that sequence.

    Null or empty text becomes a single end token. Duplicate rows are packed separately, and
    document ids may be null.
    """
    use_small_batches(spark)
    return pack_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each stage's output to shared storage."""
    output_dir = new_temp_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
