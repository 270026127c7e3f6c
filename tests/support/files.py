"""Serializers for synthetic CSV, JSON and XLSX landing files."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell styles: 1 = date, 2 = datetime, 3 = plain decimal, 4 = number with a text suffix.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="4"/>'
    '<xf numFmtId="165"/></cellXfs>'
)


def csv_bytes(records: Sequence[Mapping], delimiter: str = ",") -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), delimiter=delimiter)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def json_bytes(records: Sequence[Mapping], lines: bool = False) -> bytes:
    return (
        "\n".join(map(json.dumps, records)) if lines else json.dumps(records)
    ).encode()


def xlsx_bytes(records: Sequence[Mapping]) -> bytes:
    """Serialize records to an XLSX workbook using inline strings. Supports up to 26 columns."""
    rows_xml = ""
    for row_number, values in enumerate(
        [records[0], *(row.values() for row in records)], start=1
    ):
        cells = (
            f'<c r="{chr(65 + column_index)}{row_number}" t="inlineStr"><is><t xml:space="preserve">'
            f"{escape(str(value), {chr(13): '&#13;'})}</t></is></c>"
            for column_index, value in enumerate(values)
            if value is not None
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    return workbook_bytes(rows_xml)


def workbook_bytes(
    rows_xml: str, shared_strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook from row XML. The first tab is stored in `sheet2.xml`."""
    targets = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "data": ("worksheet", "worksheets/sheet2.xml"),
        "looks": ("styles", "styles.xml"),
        "texts": ("sharedStrings", "sharedStrings.xml"),
    }
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    sheets_xml = '<sheet name="Data" r:id="data"/><sheet name="Notes" r:id="notes"/>'
    render_sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'.format
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{settings}'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "worksheets/sheet1.xml": render_sheet(
            '<row r="1"><c r="A1"><v>0</v></c></row>'
        ),
        "worksheets/sheet2.xml": render_sheet(rows_xml),
        "styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
