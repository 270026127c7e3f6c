"""Executor-side reader for an .xlsx workbook's first sheet, since Spark has no Excel source."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

from starlift.sources.text_files import Record

# Built-in date and time format IDs, and worksheet size limits (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

_CHUNK_BYTES = 8192
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_workbook(stream: BinaryIO) -> tuple[list[str], Iterator[Record]]:
    """Return row 1 as the header and a lazy iterator of rows through the last non-empty one."""
    rows = _fill_row_gaps(_FirstSheetReader(ZipFile(stream)).rows())
    _, header = next(rows, (1, []))
    return [name or "" for name in header], rows


def _fill_row_gaps(rows: Iterator[Record]) -> Iterator[Record]:
    prev_row_no = 0
    for row_no, values in rows:
        if row_no <= prev_row_no:
            raise ValueError("the rows are out of order")
        yield from (
            (blank_row_no, []) for blank_row_no in range(prev_row_no + 1, row_no)
        )
        yield row_no, values
        prev_row_no = row_no


class _FirstSheetReader:
    def __init__(self, archive: ZipFile):
        self._archive = archive
        workbook = fromstring(archive.read("xl/workbook.xml"))
        self._namespace = workbook.tag.removesuffix("workbook")
        self._text_tag = f"{self._namespace}t"
        self._columns = _ColumnNumbers()
        self._parts = {}
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            self._parts[rel.get("Id")] = self._parts[
                posixpath.basename(rel.get("Type"))
            ] = path
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._shared = list(map(self._text, self._children("sharedStrings", "{*}sst")))
        self._date_styles = self._find_date_styles()

    def rows(self) -> Iterator[Record]:
        """Yield non-empty rows. A row or cell without a reference follows the previous one."""
        inline_tag = f"{self._namespace}is"
        value_tag = f"{self._namespace}v"
        row_no = 0
        for row in self._children(self._sheet, "{*}worksheet/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            values, column_no = {}, 0
            for cell in row:
                column_no = (
                    self._columns[cell.get("r", "").rstrip("0123456789")]
                    or column_no + 1
                )
                if raw_value := cell.findtext(value_tag):
                    values[column_no] = self._value(cell, raw_value)
                elif (inline_string := cell.find(inline_tag)) is not None:
                    values[column_no] = self._text(inline_string)
            if row_no > _MAX_ROWS or max(values, default=0) > _MAX_COLUMNS:
                raise ValueError("a cell lies outside the sheet")
            if values:
                yield row_no, list(map(values.get, range(1, max(values) + 1)))

    def _value(self, cell: Element, raw_value: str) -> str | None:
        match cell.get("t", "n"):
            case "s":
                return self._shared[int(raw_value)]
            case "b":
                return "true" if raw_value in ("1", "true") else "false"
            case "e":
                return None
            case "n" if cell.get("s", "0") in self._date_styles:
                return self._date(raw_value)
        return raw_value

    def _date(self, serial: str) -> str:
        days = float(serial)
        if self._day_zero.year == 1899 and 1 <= days < 60:
            days += 1  # Excel incorrectly treats 1900 as a leap year.
        try:
            return (self._day_zero + timedelta(seconds=round(days * 86_400))).isoformat(
                " "
            )
        except OverflowError:
            return serial

    def _text(self, element: Element) -> str:
        tag = self._text_tag
        text = element.findtext(tag)
        if text is None:
            text = "".join(
                run.findtext(tag, "") for run in element.findall(f"{self._namespace}r")
            )
        if "_x" in text:
            text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return text

    def _find_date_styles(self) -> set[str]:
        is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_format in self._children("styles", "{*}styleSheet/{*}numFmts"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode"))
            is_date_format[custom_format.get("numFmtId")] = bool(
                re.search("[ymdhs]", format_code.lower())
            )
        styles = enumerate(self._children("styles", "{*}styleSheet/{*}cellXfs"))
        return {
            str(index)
            for index, style in styles
            if is_date_format.get(style.get("numFmtId"))
        }

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream an element's children to limit memory use. Only the sheet part is required."""
        if part not in self._parts and part != self._sheet:
            return
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(self._parts[part]) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_path}/*")


class _ColumnNumbers(dict[str, int]):
    """Cached mapping from column letters to 1-based numbers: `A` is 1 and `AA` is 27."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            self[letters[:-1]] * 26 + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]
