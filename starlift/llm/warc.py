"""Build WARC 1.1 records (ISO 28500) from web pages, and read and write WARC files.

A record is a row of three binary columns, serialized as `warc_header`, `http_header` and `payload`
followed by two CRLFs. Each header includes its terminating blank line. A non-HTTP content block is
stored entirely in `payload`.
"""

from __future__ import annotations

import io
import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    zeroifnull,
)

from starlift.llm.expressions import let
from starlift.sources.filesystem import resolve_filesystem, qualify_path
from starlift.workspace import utc_now

RECORD_COLUMNS = ("warc_header", "http_header", "payload")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
# This encoding maps each byte to one character, so headers round-trip through strings losslessly.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_URI_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}
_BYTES_PER_BATCH = 4 << 20
_GZIP_WBITS = 31

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?i)\nContent-Type:[ \t]*application/http")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`.

    `captured_at` defaults to the current UTC time. The payload is the full HTML in UTF-8, or empty
    if null. The id is stored in the `Page-ID` header field, which is blank if null. A null URL
    becomes `about:blank`, and whitespace in URLs is percent-encoded. Duplicate rows produce
    identical records. Other columns are ignored.
    """
    uri = coalesce("url", lit("about:blank"))
    for character, escaped in _URI_ESCAPES.items():
        uri = replace(uri, lit(character), lit(escaped))
    captures = pages.select(
        coalesce(col("page_id").cast("string"), lit("")).alias("page"),
        uri.alias("uri"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    payload_size = octet_length("payload")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_size,
    }
    captures = captures.withColumns(
        {
            "digest": payload_digest(),
            "http_header": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )

    date = (captured_at or utc_now()).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_hash = md5(concat_ws(" ", lit(date), "page", "uri", "digest"))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Page-ID": col("page"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("http_header").cast("long") + payload_size,
    }
    return captures.withColumn("warc_header", _build_header("WARC/1.1", fields)).select(
        *RECORD_COLUMNS
    )


def get_header_field(name: str) -> Column:
    """Return a `warc_header` field decoded as ISO-8859-1, or an empty string if it is missing."""
    header = decode("warc_header", _SINGLE_BYTE_CHARSET)
    return regexp_extract(header, rf"\n(?i){re.escape(name)}:[ \t]*([^\r\n]*)", 1)


def payload_digest() -> Column:
    """Return the Base32-encoded SHA-1 of `payload`, the conventional digest in web archives."""

    def to_base32hex(hex_digest: Column) -> Column:
        parts = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*(lpad(part, 8, "0") for part in parts))

    base32hex_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    return translate(
        let(sha1("payload"), to_base32hex), base32hex_alphabet, base32_alphabet
    )


def to_revisit_records(
    responses: DataFrame, record_id: Column, uri: Column, date: Column
) -> DataFrame:
    """Convert response records to revisit records with empty payloads.

    `record_id`, `uri` and `date` identify the original record that each revisit refers to.
    """
    strip_pattern = (
        r"(?i)\r?\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*|[\r\n]+\z"
    )
    base_header = regexp_replace(
        decode("warc_header", _SINGLE_BYTE_CHARSET), strip_pattern, ""
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Content-Length": octet_length("http_header"),
    }
    header = _build_header(base_header, fields, _SINGLE_BYTE_CHARSET)
    return responses.select(header, "http_header", lit(b"")).toDF(*RECORD_COLUMNS)


def write_warc(records: DataFrame, folder: str, *, level: int = 1) -> int:
    """Write one `.warc.gz` file per partition to a new folder, and return the record count.

    Each record is a separate gzip member. Files are renamed to their final path only when complete,
    and retried tasks use the same final path, so executor failures do not duplicate records.
    """
    folder = qualify_path(records.sparkSession, folder)
    filesystem, path = resolve_filesystem(folder)
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    filesystem.create_dir(path)
    counts = records.select(*RECORD_COLUMNS).mapInArrow(
        partial(_write, folder, level), "records bigint"
    )
    return counts.agg(zeroifnull(F.sum("records"))).first()[0]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files in a folder, streaming each file.

    A malformed or truncated file fails the job.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(
        _read_record_batches, ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    )


def _build_header(
    prefix: Column | str, fields: dict[str, Column | str], charset: str = "UTF-8"
) -> Column:
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return encode(concat_ws(_CRLF, lit(prefix), *lines, lit(_CRLF)), charset)


def _write(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    task, (filesystem, path), count = TaskContext.get(), resolve_filesystem(folder), 0
    temp_path = f"{path}/.attempt-{task.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, buffer_size=_BYTES_PER_BATCH) as file:
        while batch is not None:
            for parts in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                file.write(
                    zlib.compress(b"".join((*parts, _RECORD_END)), level, _GZIP_WBITS)
                )
            count, batch = count + len(batch), next(batches, None)
    filesystem.move(temp_path, f"{path}/part-{task.partitionId():06}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = resolve_filesystem(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path), _BYTES_PER_BATCH
        ) as file:
            while record := _read_next_record(file, uri):
                records.append(record)
                buffered_bytes += sum(map(len, record))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch(dict(zip(RECORD_COLUMNS, zip(*records))))
                    records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(dict(zip(RECORD_COLUMNS, zip(*records))))


def _read_next_record(file: BinaryIO, uri: str) -> tuple[bytes, bytes, bytes] | None:
    lines = [file.readline()]
    if not lines[0]:
        return None
    while lines[-1].strip():
        lines.append(file.readline())
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if not header.startswith(b"WARC/") or not length_match:
        raise ValueError(f"{uri} holds a malformed WARC header")
    block = file.read(int(length_match[1]))
    if file.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError(f"{uri} holds a record that is cut short")
    blank_line = (
        _BLANK_LINE_PATTERN.search(block)
        if _HTTP_CONTENT_TYPE_PATTERN.search(header)
        else None
    )
    payload_start = blank_line.end() if blank_line else 0
    return header, block[:payload_start], block[payload_start:]
