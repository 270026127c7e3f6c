"""Executor-side readers for CSV and JSON file splits, using Python's standard library parsers.

A split is a byte range and includes every line that starts in it. A small file is a single split.
"""

from __future__ import annotations

import codecs
import csv
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, takewhile
from typing import Any, BinaryIO, NamedTuple

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t")

Record = tuple[int, list[str | None]]

# `csv` would end a record at a lone CR, so mask it with a surrogate that UTF-8 cannot contain.
_LONE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = chr(0xDC0D)

_CHUNK_BYTES = 1 << 20
_JSON_SPACE = re.compile(r"[ \t\r\n]*")
# A decode error this close to the end of the buffer may just be a truncated token.
_MAX_TOKEN_LENGTH = 16


class FileSplit(NamedTuple):
    """A byte range of a file, with the context needed to parse it independently."""

    start: int
    end: int
    first_line: int = 1
    starts_quoted: bool = False
    keys: list[str] | None = None


class SplitStats(NamedTuple):
    """Statistics for one split, used to resolve the parsing context of the file's other splits."""

    lines: int
    opens_quote: bool = False
    stays_quoted: bool = False
    keys: list[str] | None = None


class OpenQuote(ValueError):
    """Raised when the input ends inside a quoted field."""


def read_csv(stream: BinaryIO, piece: FileSplit) -> tuple[list[str], Iterator[Record]]:
    """Return the file's header and the records that start in the split, with line numbers."""
    delimiter, header_line_no, header = _read_csv_header(stream)
    split_lines = list(_iter_lines(stream, piece.start, piece.end))
    # The last record may continue into the next split.
    records = _iter_csv_records(
        chain(split_lines, map(bytes.decode, stream)), delimiter, piece.starts_quoted
    )
    return header, (
        (piece.first_line + offset, fields)
        for offset, fields in takewhile(
            lambda record: record[0] < len(split_lines), records
        )
        if offset >= 0 and piece.first_line + offset > header_line_no
    )


def outline_csv(stream: BinaryIO, piece: FileSplit) -> SplitStats:
    """Return the split's line count and its final quote state for each initial quote state."""
    delimiter, _, _ = _read_csv_header(stream)
    split_lines = list(_iter_lines(stream, piece.start, piece.end))

    def ends_quoted(starts_quoted: bool) -> bool:
        try:
            for _ in _iter_csv_records(split_lines, delimiter, starts_quoted):
                pass
        except OpenQuote:
            return True
        return False

    return SplitStats(len(split_lines), ends_quoted(False), ends_quoted(True))


def read_json(stream: BinaryIO, piece: FileSplit) -> tuple[list[str], Iterator[Record]]:
    """Return the file's keys in first-seen order and the split's objects as string records."""
    _, objects = _read_json_objects(stream, piece)
    keys = piece.keys
    if keys is None:  # No precomputed keys means this split covers the whole file.
        objects = list(objects)
        keys = _collect_keys(objects)
    return keys, (
        (piece.first_line + offset, [_json_cell(record.get(key)) for key in keys])
        for offset, record in objects
    )


def outline_json(stream: BinaryIO, piece: FileSplit) -> SplitStats:
    """Return the split's line count and distinct keys."""
    line_count, objects = _read_json_objects(stream, piece)
    return SplitStats(line_count, keys=_collect_keys(objects))


def _iter_lines(
    stream: BinaryIO, start: int = 0, end: float = float("inf")
) -> Iterator[str]:
    stream.seek(max(start - 1, 0))
    position = start - 1 + len(stream.readline()) if start else 0
    while position < end and (line := stream.readline()):
        yield line.decode("utf-8" if position else "utf-8-sig")
        position += len(line)


def _read_csv_header(stream: BinaryIO) -> tuple[str, int, list[str]]:
    first_line = next(
        (line for line in _iter_lines(stream) if line not in ("", "\n", "\r\n")), None
    )
    if first_line is None:
        raise ValueError("the file is empty")
    delimiter = max(DELIMITERS, key=first_line.count)
    offset, header = next(
        _iter_csv_records(_iter_lines(stream), delimiter, starts_quoted=False)
    )
    return delimiter, offset + 1, header


def _iter_csv_records(
    lines: Iterable[str], delimiter: str, starts_quoted: bool
) -> Iterator[Record]:
    """Yield each record with its first line's offset, or -1 if it started before `lines`."""
    exhausted = has_masked_cr = False

    def preprocess_lines() -> Iterator[str]:
        nonlocal exhausted, has_masked_cr
        if starts_quoted:
            yield '"'
        for line in lines:
            if line.count("\r") > line.endswith("\r\n"):
                line, has_masked_cr = _LONE_CR.sub(_CR_PLACEHOLDER, line), True
            yield line
        exhausted = True

    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(preprocess_lines(), delimiter=delimiter)
    offset = -starts_quoted
    for fields in reader:
        if exhausted:
            raise OpenQuote("a quote is never closed")
        if has_masked_cr:
            fields, has_masked_cr = [
                field.replace(_CR_PLACEHOLDER, "\r") for field in fields
            ], False
        if fields:
            yield offset, fields
        offset = reader.line_num - starts_quoted


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _read_json_objects(
    stream: BinaryIO, piece: FileSplit
) -> tuple[int, Iterable[tuple[int, dict]]]:
    """Return the split's line count and indexed objects. The first split reads an entire array."""
    decoder = json.JSONDecoder(
        parse_int=_RawJsonNumber,
        parse_float=_RawJsonNumber,
        parse_constant=_reject_json_constant,
    )
    stream.seek(0)
    chunks = (chunk.lstrip(b"\xef\xbb\xbf \t\r\n") for chunk in iter(stream.read1, b""))
    if next(filter(None, chunks), b"").startswith(b"["):
        lines = []
        values = [] if piece.start else enumerate(_JsonArrayReader(stream, decoder))
    else:
        lines = list(_iter_lines(stream, piece.start, piece.end))
        values = (
            (offset, decoder.decode(line))
            for offset, line in enumerate(lines)
            if line.strip()
        )
    return len(lines), ((offset, _require_object(value)) for offset, value in values)


class _JsonArrayReader:
    """Stream the items of an arbitrarily large JSON array, buffering one chunk at a time."""

    def __init__(self, stream: BinaryIO, decoder: json.JSONDecoder):
        stream.seek(0)
        self._stream, self._decoder = stream, decoder
        self._utf8 = codecs.getincrementaldecoder("utf-8-sig")()
        self._text, self._at = "", 0

    def __iter__(self) -> Iterator[Any]:
        separator = self._take()
        if separator == "[" and self._peek() == "]":
            separator = self._take()
        elif separator == "[":
            yield self._item()
            while (separator := self._take()) == ",":
                yield self._item()
        if separator != "]" or self._peek():
            raise ValueError("the array is malformed")

    def _item(self) -> Any:
        self._peek()
        while True:
            try:
                item, self._at = self._decoder.raw_decode(self._text, self._at)
                return item
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.pos + _MAX_TOKEN_LENGTH > len(self._text)
                    or "Unterminated" in error.msg
                )
                if not (maybe_truncated and self._read_more()):
                    raise

    def _peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        while True:
            self._at = _JSON_SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def _take(self) -> str:
        character = self._peek()
        self._at += len(character)
        return character

    def _read_more(self) -> bool:
        remaining = self._text[self._at :]
        chunk = self._stream.read(max(_CHUNK_BYTES, len(remaining)))
        self._text, self._at = remaining + self._utf8.decode(chunk, final=not chunk), 0
        return bool(chunk)


def _require_object(value: Any) -> dict:
    if not isinstance(value, dict):
        raise ValueError("a record is not a JSON object")
    return value


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _collect_keys(objects: Iterable[tuple[int, dict]]) -> list[str]:
    return list(dict.fromkeys(chain.from_iterable(record for _, record in objects)))


def _json_cell(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _json_text(value)


def _json_text(value: Any) -> str:
    if isinstance(value, dict):
        members = (
            f"{_json_text(key)}:{_json_text(item)}" for key, item in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
