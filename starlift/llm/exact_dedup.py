"""Incremental exact deduplication of a corpus using stateful streaming.

One stream appends the digest, id and locator of each new document to a ledger. A second tracks,
for each digest, the id and locator of the canonical row and the number of copies. That state is
stored in RocksDB, holds no text and never expires. To guard against hash collisions, both texts of
every digest match are fetched by locator and compared byte for byte. Only built-in Spark functions
are used.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starlift.llm.expressions import WHITESPACE_PATTERN, text_or_empty
from starlift.llm.rows import (
    prune_files,
    apply_dedup_decisions,
    locator,
    ensure_parquet_path,
    dedup_sort_key,
    prefilter_by_bitmap,
    stored,
)
from starlift.operators.joins import coalesce_by_size, lookup_join
from starlift.workspace import Scratch, new_temp_path, materialize

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state partitions of an executor share one memory budget.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
# By default a file stream skips files more than a week older than the newest one it has seen.
_UNLIMITED_AGE = f"{1 << 62}ms"


def normalize_text() -> Column:
    """Collapse each whitespace run in `text` to one space, without rewriting single spaces."""
    return regexp_replace(
        text_or_empty(), rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))", " "
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text, as bytes."""
    return unhex(sha2(text, 256))


class DedupStream:
    """Deduplicates the Parquet files that arrive in `source`, persisting state in `state_dir`.

    Source files must never be moved or modified, as locators point into them. A new instance with
    the same `state_dir` resumes from the last checkpoint, including after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        *,
        schema: StructType | str = "doc_id bigint, text string",
        digest: Callable[[Column], Column] = sha256,
        bytes_per_batch: int = 1 << 40,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = state_dir
        self._schema = schema
        self._digest = digest
        self._bytes_per_batch = bytes_per_batch

    def catch_up(self) -> DataFrame:
        """Ingest new files and return a deduplication decision for every document seen so far.

        Texts are compared after `normalize_text`, with null treated as empty. In each duplicate
        group, the row with the smallest id is `kept`; null ids sort last, and only one of any
        repeated rows is kept. The other columns are `doc_id`, `keep_id`, `group_size`, `digest` and
        `locator`.
        """
        ledger = self._update_state()
        if ledger.isEmpty():
            return _build_dedup_decisions(
                ledger.withColumns({"keeper": dedup_sort_key(), "copies": lit(1)})
            )
        duplicate_groups = materialize(
            self.state().filter(col("copies") > 1), "repeated"
        )
        grouped = materialize(
            lookup_join(ledger, duplicate_groups, ["digest"], compact=True), "copies"
        )
        collisions = self._check_hits(grouped)
        if not collisions.isEmpty():
            grouped = self._regrouped_by_text(grouped, collisions)
        return _build_dedup_decisions(grouped)

    def state(self) -> DataFrame:
        """Read the state store: `digest`, `keeper` (canonical id and locator) and `copies`."""
        state = self._spark.read.format("statestore").load(f"{self._folder}/state")
        return state.select("key.*", "value.*").toDF("digest", "keeper", "copies")

    def _update_state(self) -> DataFrame:
        """Run both streams over all available data and return the ledger."""
        session = _create_stateful_session(self._spark)
        # A file stream requires a directory or a glob. A glob lets the source be a single file too.
        source_glob = re.sub(r"[^/]+$", r"{\g<0>}", self._source)
        reader = session.readStream.option("maxBytesPerTrigger", self._bytes_per_batch)
        source_stream = (
            reader.option("maxFileAge", _UNLIMITED_AGE)
            .schema(self._schema)
            .parquet(source_glob)
        )
        digest = self._digest(normalize_text()).alias("digest")
        entries = source_stream.select("doc_id", locator(source_stream), digest)
        ledger_path = f"{self._folder}/ledger"
        self._drain(
            entries.writeStream.format("parquet").option("path", ledger_path), "intake"
        )

        ledger_stream = session.readStream.schema(entries.schema).parquet(ledger_path)
        digest_groups = _group_duplicates(ledger_stream, "digest")
        self._drain(
            digest_groups.writeStream.format("noop").outputMode("update"), "state"
        )
        return self._spark.read.schema(entries.schema).parquet(ledger_path)

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/{checkpoint_name}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _check_hits(self, grouped: DataFrame) -> DataFrame:
        """Verify new digest matches against their canonical rows and return colliding digests.

        Each match is verified once. When a smaller id arrives, the previous canonical row is
        compared with the new one, which transitively covers all rows verified against it.
        """
        checked_path = f"{self._folder}/checked"
        empty_df = grouped.select("locator", "digest", lit(True).alias("equal")).limit(
            0
        )
        empty_df.write.mode("ignore").parquet(checked_path)
        reader = self._spark.read.schema(empty_df.schema)
        candidates = grouped.select(
            "locator", "digest", col("keeper.locator").alias("original")
        )
        candidates = candidates.filter(col("locator") != col("original"))
        with Scratch(self._spark) as scratch:
            candidates = scratch.keep(
                coalesce_by_size(
                    candidates.join(
                        reader.parquet(checked_path), "locator", "left_anti"
                    )
                )
            )
            locators = candidates.select(
                explode(array("locator", "original")).alias("locator")
            )
            texts = scratch.keep(coalesce_by_size(self._texts(locators.distinct())))
            pairs = lookup_join(
                candidates.join(texts, "locator", "left"),
                texts.toDF("original", "original_text"),
                ["original"],
                keys_from=candidates,
            )
            missing_text_error = raise_error(
                lit("A file was changed or removed after it was deduplicated")
            )
            is_equal = coalesce(
                col("text") == col("original_text"), missing_text_error
            ).alias("equal")
            pairs.select("locator", "digest", is_equal).write.mode("append").parquet(
                checked_path
            )
        return (
            reader.parquet(checked_path)
            .filter(~col("equal"))
            .select("digest")
            .distinct()
        )

    def _regrouped_by_text(
        self, grouped: DataFrame, collisions: DataFrame
    ) -> DataFrame:
        colliding_rows = lookup_join(grouped, collisions, ["digest"], "left_semi").drop(
            "keeper", "copies"
        )
        colliding_rows = materialize(
            colliding_rows.join(self._texts(colliding_rows), "locator"), "collisions"
        )
        regrouped = lookup_join(
            colliding_rows, _group_duplicates(colliding_rows, "text"), ["text"]
        ).drop("text")
        return lookup_join(grouped, collisions, ["digest"], "left_anti").unionByName(
            regrouped
        )

    def _texts(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalized `text` for each `locator`, scanning only the referenced files."""
        source_df = self._spark.read.schema(self._schema).parquet(self._source)
        prefiltered = prefilter_by_bitmap(
            prune_files(source_df, locators).select(locator(source_df), "text"),
            locators,
            "locator",
        )
        return prefiltered.join(locators, "locator", "left_semi").withColumn(
            "text", normalize_text()
        )


def find_exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Stream `docs` through a new `DedupStream`. Columns other than id and text are ignored."""
    spark = docs.sparkSession
    schema = docs.select("doc_id", "text").schema
    state_dir = new_temp_path(spark, "dedup")
    return DedupStream(
        spark, ensure_parquet_path(docs), state_dir, schema=schema
    ).catch_up()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that `find_exact_duplicate_groups` keeps for each text, with all columns."""
    docs = stored(docs)
    return apply_dedup_decisions(docs, find_exact_duplicate_groups(docs))


def _group_duplicates(entries: DataFrame, key: str) -> DataFrame:
    canonical = F.min(dedup_sort_key())
    group_size = count("*")
    return entries.groupBy(key).agg(
        canonical.alias("keeper"), group_size.alias("copies")
    )


def _build_dedup_decisions(grouped: DataFrame) -> DataFrame:
    canonical = coalesce("keeper", dedup_sort_key())
    return grouped.select(
        "doc_id",
        canonical.doc_id.alias("keep_id"),
        coalesce("copies", lit(1)).cast("long").alias("group_size"),
        (canonical.locator == col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to store streaming state on disk in RocksDB."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    for key, value in _STATE_SETTINGS.items():
        session.conf.set(key, value)
    return session
