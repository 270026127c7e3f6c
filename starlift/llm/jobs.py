"""Predefined jobs over the `documents`, `labels` and `pages` tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from starlift.llm import warc
from starlift.llm.archive import Archive
from starlift.llm.exact_dedup import find_exact_duplicate_groups
from starlift.llm.language_model import LanguageModel
from starlift.llm.mixing import plan_mixture
from starlift.llm.packing import pack_pieces
from starlift.llm.quality_classifier import QualityClassifier
from starlift.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    select_trusted_documents,
)
from starlift.llm.secret_scan import SECRET_PATTERNS, find_secrets
from starlift.llm.simhash import find_near_duplicate_groups
from starlift.llm.tokens import tokenize_and_split
from starlift.operators.joins import lookup_join
from starlift.sources.tables import table_path
from starlift.workspace import new_temp_path, materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096

# DuckDB SQL equivalent of `find_exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and `kept` flag, training on the corpus alone."""
    docs = read_documents(spark, data_dir)
    return (
        QualityClassifier.fit(docs).classify(docs).select("doc_id", "quality", "kept")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, similarity to those labelled good, and `kept` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted_docs = select_trusted_documents(
        docs, spark.read.parquet(table_path(data_dir, "labels"))
    )
    return apply_quality_rules(docs, fit_log_ratios(trusted_docs, docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability. One in seven is held out of training by id CRC."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of known kinds."""
    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document draw in a corpus-sized mixture that rebalances the sources."""
    mixture = plan_mixture(read_documents(spark, data_dir))
    return mixture.draws.withColumn("exponent", lit(mixture.exponent))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on the corpus."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packing manifest with the token `ids` of each piece, for `assemble_sequences`."""
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir), capacity=SEQUENCE_TOKENS
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID, max_length=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export them as WARC files with revisit records, and summarize the export.

    A revisit record reports the payload size and digest of the response that it `refers_to`.
    """
    temp_dir = new_temp_path(spark, "pages")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    archive = Archive.create(warc.build_response_records(pages), f"{temp_dir}/archive")
    warc.write_warc(archive.records(revisit_from=0), f"{temp_dir}/warc")

    is_revisit = col("record_type") == "revisit"
    record_id = warc.get_header_field("WARC-Record-ID")
    refers_to_id = warc.get_header_field("WARC-Refers-To")
    response_id = when(is_revisit, refers_to_id).otherwise(record_id)
    records = warc.read_warc(spark, f"{temp_dir}/warc")
    records = records.withColumn(
        "record_type", warc.get_header_field("WARC-Type")
    ).select(
        warc.get_header_field("Page-ID").try_cast("long").alias("page_id"),
        "record_type",
        response_id.alias("response"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest().alias("payload_digest"),
    )
    records = materialize(records, "records")
    responses = records.filter(~is_revisit).drop("record_type").distinct()
    responses = responses.withColumnRenamed("page_id", "refers_to")
    resolved = lookup_join(
        records.drop("payload_bytes", "payload_digest"), responses, ["response"]
    )
    refers_to = when(is_revisit, col("refers_to")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
