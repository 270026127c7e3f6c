"""A content-addressed archive of WARC records.

`payloads` stores each distinct payload once, keyed by its SHA-256. `headers` stores the exact
header bytes of every record and the address of its payload. Payloads are bucketed by address, so
reconstructing records shuffles the small headers rather than the payloads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    struct,
    when,
)

from starlift.llm.rows import prefilter_by_bitmap
from starlift.llm.warc import RECORD_COLUMNS, to_revisit_records, get_header_field
from starlift.operators.joins import lookup_join
from starlift.workspace import materialize


class Archive:
    """A WARC archive stored in a folder. See `starlift.llm.warc` for the record schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> Archive:
        """Create an archive of `records` in a new folder. The input is read twice.

        Payloads with the same address are compared byte for byte, and a hash collision fails the
        job. Null headers and payloads are treated as empty, duplicate records are kept, and extra
        columns are ignored. A partially created archive cannot be read.
        """
        spark = records.sparkSession
        records = _with_content_address(records)
        _extract_headers(records).write.parquet(f"{folder}/headers", compression="zstd")

        # With as many buckets as shuffle partitions, each bucket is written by a single task.
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = _deduplicate_payloads(records).write
        with _temporary_table(spark) as table:
            writer.bucketBy(buckets, "address").saveAsTable(
                table, "parquet", path=f"{folder}/payloads", compression="zstd"
            )
        spark.range(buckets, buckets + 1, 1, 1).toDF("buckets").write.parquet(
            f"{folder}/layout"
        )
        return cls(spark, folder)

    def add(self, records: DataFrame) -> None:
        """Append `records` using the same rules as `create`, storing only new payloads.

        A payload whose address already exists is compared with the stored one. Payloads are written
        first, so an interrupted job leaves no orphaned headers. Concurrent writers are not
        supported.
        """
        records = _with_content_address(records)
        headers = materialize(_extract_headers(records), "headers")
        stored = prefilter_by_bitmap(self.payloads(), headers, "address").toDF(
            "address", "stored"
        )
        incoming = _deduplicate_payloads(records).join(stored, "address", "left")
        is_new = (
            when(isnull("stored"), True)
            .when(col("stored") == col("payload"), False)
            .otherwise(_raise_hash_collision())
        )
        with self._payload_table() as table:
            incoming.filter(is_new).drop("stored").write.insertInto(table)
        headers.write.parquet(f"{self._folder}/headers", "append", compression="zstd")

    def headers(self) -> DataFrame:
        """Return each record's `warc_header`, `http_header`, `address` and `payload_bytes`."""
        schema = (
            "warc_header binary, http_header binary, address string, payload_bytes int"
        )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/headers")

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `address`."""
        with self._payload_table() as table:
            return self._spark.table(table)

    def records(self, *, revisit_from: int | None = None) -> DataFrame:
        """The stored records, byte for byte. A missing or altered payload fails the job.

        With `revisit_from`, a response of at least that many bytes whose payload an earlier one has
        comes as a revisit of that one. Earlier means by `Page-ID`, blank ones last, then by date
        and record id. Exact repeats of the earliest record all stay responses.
        """
        headers = self.headers()
        payloads = self.payloads()
        capture = _build_capture_struct()
        shared = headers.groupBy("address").agg(
            F.min(capture).alias("first"), count("*").alias("n")
        )
        shared = materialize(shared.filter(col("n") > 1).drop("n"), "shared")
        headers = lookup_join(headers, shared, ["address"])
        first = col("first")
        is_duplicate = first.isNotNull() & (capture != first)

        # Use the bucketed join only for each payload's first record, as duplicates could skew it.
        result = _verify_payloads(
            headers.filter(~is_duplicate).join(payloads, "address", "left")
        )
        duplicates = headers.filter(is_duplicate)
        if revisit_from is not None:
            is_revisit = ~capture.no_response & (col("payload_bytes") >= revisit_from)
            result = result.union(
                to_revisit_records(
                    duplicates.filter(is_revisit),
                    first.record_id,
                    first.uri,
                    first.date,
                )
            )
            duplicates = duplicates.filter(~is_revisit)
        if duplicates.isEmpty():
            return result
        referenced = payloads.join(
            duplicates.select("address").distinct(), "address", "left_semi"
        )
        return result.union(
            _verify_payloads(lookup_join(duplicates, referenced, ["address"]))
        )

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        layout = (
            self._spark.read.schema("buckets bigint")
            .parquet(f"{self._folder}/layout")
            .first()
        )
        location = f"{self._folder}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(self._spark) as table:
            self._spark.sql(
                f"CREATE TABLE {table} (address string, payload binary) "
                "USING parquet OPTIONS (compression 'zstd') "
                f"CLUSTERED BY (address) INTO {layout.buckets} BUCKETS LOCATION '{location}'"
            )
            yield table


def _content_address() -> Column:
    return sha2("payload", 256)


def _raise_hash_collision() -> Column:
    return raise_error(lit("Different payloads have the same SHA-256"))


def _with_content_address(records: DataFrame) -> DataFrame:
    columns = (coalesce(name, lit(b"")).alias(name) for name in RECORD_COLUMNS)
    return records.select(*columns).withColumn("address", _content_address())


def _extract_headers(hashed_records: DataFrame) -> DataFrame:
    return hashed_records.withColumn("payload_bytes", octet_length("payload")).drop(
        "payload"
    )


def _deduplicate_payloads(hashed_records: DataFrame) -> DataFrame:
    payload_set = collect_set("payload")
    payload = when(size(payload_set) == 1, payload_set[0]).otherwise(
        _raise_hash_collision()
    )
    return hashed_records.groupBy("address").agg(payload.alias("payload"))


def _build_capture_struct() -> Column:
    """Build a struct of capture metadata, ordered so that the revisit target sorts first."""
    page_id = get_header_field("Page-ID").try_cast("long")
    return struct(
        (get_header_field("WARC-Type") != "response").alias("no_response"),
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        get_header_field("WARC-Date").alias("date"),
        get_header_field("WARC-Record-ID").alias("record_id"),
        get_header_field("WARC-Target-URI").alias("uri"),
    )


def _verify_payloads(records: DataFrame) -> DataFrame:
    error = raise_error(concat(lit("Missing or altered payload "), "address"))
    payload = when(_content_address() == col("address"), col("payload")).otherwise(
        error
    )
    return records.withColumn("payload", payload).select(*RECORD_COLUMNS)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark only tracks bucketing through its catalog. Dropping the table does not affect its files or
    the DataFrames that read them.
    """
    name = f"payloads_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
