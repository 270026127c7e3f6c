"""Plain-Python reference implementation of the load, used to verify Spark's results.

It processes one row and one file at a time and shares no code with the library.
"""

from __future__ import annotations

import io
import json
import math
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from operator import itemgetter
from xml.dom import minidom

import pyarrow.parquet as pq
import regex

ROOM_TYPES = ("2D", "3D", "VIP", "XD")
NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
DIMENSION_ID_COLUMNS = (
    "id_pelicula",
    "id_teatro",
    "id_sala",
    "id_fecha",
    "id_tipo_sala",
)
KEY_SETS = (
    DIMENSION_ID_COLUMNS,
    ("titulo", "nombre_teatro", "numero_sala", "fecha", "tipo"),
    ("id_fecha", "fecha"),
)
REQUIRED_COLUMNS = (
    "titulo_pelicula genero clasificacion duracion_minutos fecha_estreno_pelicula nombre_teatro "
    "ciudad zona numero_sala capacidad_sala tipo_sala fecha_funcion dia_semana boletos_vendidos "
    "precio_boleto_cop"
).split()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def clean(text):
    if text is None:
        return None
    text = regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", str(text))
    text = re.sub(r"[\t\r\n]", " ", text)
    return None if text in ("nan", "None", "") else text


def fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()


def number(text):
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def whole(text):
    if number(text) is None or Decimal(text) != Decimal(text).to_integral_value():
        return None
    return int(Decimal(text)) if -(2**63) <= Decimal(text) < 2**63 else None


def money(text):
    if number(text) is None or abs(number(text)) > 1e20:
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def moment(text):
    for date_pattern in (
        r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
        r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})",
        r"(?P<d>\d\d?)-(?P<m>\d\d?)-(?P<y>\d{4})",
    ):
        time_pattern = r"([ T](?P<H>\d\d):(?P<M>\d\d)(:(?P<S>\d\d))?)?"
        if match := re.fullmatch(date_pattern + time_pattern, text or "", re.ASCII):
            try:
                return datetime(*(int(match[part] or 0) for part in "ymdHMS"))
            except ValueError:
                return None
    return None


def date_key(text):
    timestamp = moment(text)
    return timestamp and timestamp.year * 10000 + timestamp.month * 100 + timestamp.day


def room_type(text):
    return text.upper() if text and text.upper() in ROOM_TYPES else None


def parse_bounded_count(text, max_value):
    value = whole(text)
    return value if value is not None and 1 <= value <= max_value else None


def column_names(header):
    names = []
    for position, raw in enumerate(header):
        repeats = header[:position].count(raw)
        name = ""
        for character in unicodedata.normalize(
            "NFKD", f"{raw}.{repeats}" if repeats else raw
        ):
            if ord(character) > 127:
                continue
            if character.isalnum():
                name += character.lower()
            elif (character.isspace() or character in "-._") and not name.endswith("_"):
                name += "_"
        names.append(name.strip("_") or f"columna_{position}")
    return names


def read_csv(content):
    text = content.decode("utf-8-sig")
    first_line = next(line for line in re.split(r"\r?\n", text) if line)
    delimiter = sorted(",;\t", key=lambda candidate: -first_line.count(candidate))[0]
    records, fields, field, state = [], [], "", "line"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif token == delimiter:
            fields = [*fields, field]
            field = ""
            state = "field"
        elif token in ("\n", "\r\n"):
            records += [[*fields, field]] * (state != "line")
            fields, field, state = [], "", "line"
        else:
            state, field = "plain", field + token
    if state == "quoted":
        raise ValueError("open quote")
    header, *body = records
    return header, [
        _pad_record(record, header) for record in body if len(record) <= len(header)
    ]


def read_json(content):
    text = content.decode("utf-8-sig")
    tag_number = "<number>{}</number>".format
    parse = json.JSONDecoder(
        parse_int=tag_number, parse_float=tag_number, parse_constant=int
    ).decode
    if text.lstrip().startswith("["):
        objects = parse(text)
    else:
        objects = [parse(line) for line in text.split("\n") if line.strip()]
    header = list({key: None for record in objects for key in record.keys()})

    def serialize_value(value):
        if value is None or isinstance(value, str):
            return value and re.sub("</?number>", "", value)
        nested_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return re.sub('"<number>|</number>"', "", nested_json)

    return header, [
        [serialize_value(record.get(key)) for key in header] for record in objects
    ]


def read_xlsx(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(element, tag):
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for item in matches for node in item.childNodes)

    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("_rels/workbook.xml.rels", "Relationship")
    sheet = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}[
        first_sheet_id
    ]
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            extract_text(si, "t") for si in find_elements("sharedStrings.xml", "si")
        ]
    styles = find_elements("styles.xml", "cellXfs")[0].childNodes
    grid = {}
    for cell in find_elements(sheet, "c"):
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v")
        format_id = styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
        if cell_type == "inlineStr":
            value = extract_text(cell, "t")
        elif not value:
            continue
        elif cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type in ("b", "e"):
            value = {"1": "true", "0": "false"}.get(value)
        elif format_id in ("14", "164"):
            value = str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(Decimal(value) * 86400))
            )
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        grid[int(row), column] = value
    columns = range(1, max((column for row, column in grid if row == 1), default=0) + 1)
    header = [grid.get((1, column)) or "" for column in columns]
    rows = range(2, max((row for row, _ in grid), default=1) + 1)
    return header, [
        _pad_record([grid.get((row, col)) for col in columns], header) for row in rows
    ]


def _pad_record(record, header):
    cells = [None if cell in NULL_TOKENS else cell for cell in record]
    return cells + [None] * (len(header) - len(cells))


class SourceFile:
    """A parsed and cleaned landing file. `header` is None if the file is unreadable."""

    def __init__(self, path, content):
        self.path, self.size = path, len(content)
        self.dataset, _, extension = path.rpartition(".")
        self.extension = extension.lower()
        readers = {"csv": read_csv, "json": read_json, "xlsx": read_xlsx}
        try:
            self.header, self.records = readers[self.extension](content)
        except Exception:
            self.header, self.records = None, []
        self.names = column_names(self.header or [])
        self.raw = {
            name: [record[self.names.index(name)] for record in self.records]
            for name in self.names
        }
        self.texts = {name: list(map(clean, cells)) for name, cells in self.raw.items()}
        self.inferred = {
            name: _infer_type(name, values) for name, values in self.texts.items()
        }

    def cleaned(self):
        """Return the cleaned, typed values keyed by column name."""
        columns = {
            name: cast_to_inferred_type(name, values)
            for name, values in self.texts.items()
        }
        date_keys = [date_key(clean(value)) for value in columns.get("fecha", [])]
        if "id_fecha" not in columns and any(date_keys):
            columns["id_fecha"] = date_keys
        if "tipo" in columns:
            columns["tipo"] = [room_type(clean(value)) for value in columns["tipo"]]
        columns.pop("ingreso_total", None)
        return columns


def cast_to_inferred_type(name, values):
    """Cast a column's cleaned strings to its inferred type."""
    parsers = {
        "flag": lambda text: int(text.lower() == "true"),
        "integer": whole,
        "double": number,
        "timestamp": moment,
        "string": lambda text: text,
    }
    return list(map(parsers[_infer_type(name, values)], values))


def _infer_type(name, values):
    numbers = [text for text in values if number(text) is not None]
    dates = [text for text in values if moment(text)]
    if all((text or "").lower() in ("true", "false") for text in values):
        return "flag"
    if 10 * len(numbers) >= 7 * len(values):
        return (
            "integer" if all(whole(text) is not None for text in numbers) else "double"
        )
    if re.search("fec|date|dt|time|dia|mes|ano", name) and 10 * len(dates) >= 7 * len(
        values
    ):
        return "timestamp"
    return "string"


@cache
def dropped_files(data_dir):
    """Return the landing files eligible for loading, sorted by path."""
    contents = {
        row["file_path"]: row["file_bytes"] for row in table(data_dir, "landing_files")
    }
    return [
        SourceFile(path, contents[path]) for path in sorted(filter(is_listed, contents))
    ]


def is_listed(path):
    return re.fullmatch(r"(?is)[^/]*\.(csv|xlsx?|json)", path)


def read_monthly_batches(data_dir):
    """Return (drop ID, file) pairs in arrival order, keyed by the first day of each month."""
    batches = defaultdict(list)
    for drop in sorted(
        table(data_dir, "landing_drops"), key=itemgetter("dropped_at", "drop_id")
    ):
        if is_listed(drop["file_path"]):
            file = SourceFile(drop["file_path"], drop["file_bytes"])
            batches[drop["dropped_at"].date().replace(day=1)].append(
                (drop["drop_id"], file)
            )
    return batches


class ReferenceWarehouse:
    """In-memory warehouse with dimension members indexed by natural key and a multiset of facts."""

    def __init__(self, data_dir):
        self.members = defaultdict(dict)
        self.names = defaultdict(list)
        self.lowest_ids = {}
        self.waiting = defaultdict(list)
        self.staged = defaultdict(list)
        key_columns = {
            "film": ["title", "genre", "rating", "runtime", "release_date"],
            "theater": ["theater", "city"],
            "room": ["room_title", "room_number", "capacity"],
            "date": ["show_date"],
            "room_type": ["room_type"],
        }
        for dim, names in key_columns.items():
            for row in sorted(
                table(data_dir, f"dim_{dim}"), key=lambda row: row[f"{dim}_id"]
            ):
                self._remember(
                    dim, tuple(row[name] for name in names), row[f"{dim}_id"]
                )
        self.stored = table(data_dir, "fact_sales")
        self.facts = Counter(
            (*(row[f"{dim}_id"] for dim in key_columns), row["tickets"], row["price"])
            for row in self.stored
        )
        self.added = []

    def sync(self, dataset, rows):
        """Sync one delivery to the dimensions and facts, and return row counts by outcome."""
        counts = Counter(rows_in=len(rows))
        sales = [_parse_sale(row) for row in rows]
        for dim in ("film", "theater", "room", "date", "room_type"):
            candidates = defaultdict(list)
            for sale in sales:
                if None not in sale[dim] and (dim != "theater" or sale["zone"]):
                    candidates[_natural_key(sale[dim])].append(sale[dim])
            for natural_key, variants in candidates.items():
                if natural_key not in self.members[dim]:
                    new_id = 10**15 + len(self.names[dim])
                    self._remember(dim, tuple(map(min, zip(*variants))), new_id)
                    counts[f"{dim}s_added"] += 1
        pending_sales, self.waiting[dataset], new_facts = self.waiting[dataset], [], []
        for position, sale in enumerate(sales + pending_sales):
            dims = ("film", "theater", "room", "date", "room_type")
            fact = (
                *(self.members[d].get(_natural_key(sale[d])) for d in dims),
                *sale["amounts"],
            )
            if any(None in sale[field] for field in (*dims, "amounts")):
                status = "rejected"
            elif None in fact:
                status = "waiting"
                self.waiting[dataset].append(sale)
            elif fact in self.facts:
                status = "present"
            else:
                status = "loaded"
                new_facts.append(fact)
            counts[f"rows_{status}" if position < len(sales) else f"late_{status}"] += 1
        self.facts.update(new_facts)
        self.added += new_facts
        return counts

    def offered(self, file):
        """Return a file's cleaned columns and its rows, with dimension IDs where applicable."""
        columns = file.cleaned()
        rows = [
            {name: values[row_index] for name, values in columns.items()}
            for row_index in range(len(file.records))
        ]
        if "fact_ventas_boletos" in file.dataset.lower():
            rows = [self._looked_up(row) | row for row in rows]
        return columns, rows

    def stage(self, file):
        """Stage a file and return its key set number, columns and newly staged rows."""
        columns, rows = self.offered(file)
        key_set = next(
            (n for n, key in enumerate(KEY_SETS, 1) if {*key} <= {*rows[0]}), 0
        )
        if key_set:
            existing_keys = {_key(row, key_set) for row in self.staged[file.dataset]}
            rows = [row for row in rows if _key(row, key_set) not in existing_keys]
        self.staged[file.dataset] += rows
        return key_set, columns, rows

    def load(self, file):
        """Load a file end to end and return its audit record."""
        audit = {
            "file_path": file.path,
            "status": "failed",
            "rows_read": len(file.records),
        }
        if not file.records:
            return audit | {"rows_staged": 0, "synced": False, "facts_added": 0}
        _, columns, rows = self.stage(file)
        synced = {*REQUIRED_COLUMNS} <= {*columns}
        counts = self.sync(file.dataset, rows) if synced else Counter()
        return audit | {
            "status": "loaded",
            "rows_staged": len(rows),
            "synced": synced,
            "facts_added": counts["rows_loaded"] + counts["late_loaded"],
        }

    def _remember(self, dim, values, member_id):
        self.members[dim].setdefault(_natural_key(values), member_id)
        self.names[dim].append(values)
        key_parts = tuple(enumerate(values[:2]))
        for lookup_key in (key_parts, key_parts[:1], key_parts[1:]):
            self.lowest_ids.setdefault((dim, lookup_key), member_id)

    def _looked_up(self, row):
        def get_min_id(dim, *columns):
            lookup_key = tuple(
                (
                    position,
                    (
                        whole(clean(row[name]))
                        if name == "numero_sala"
                        else clean(row[name])
                    ),
                )
                for position, name in enumerate(columns)
                if name in row
            )
            return self.lowest_ids.get((dim, lookup_key))

        lookups = {
            "titulo": ("id_pelicula", lambda: get_min_id("film", "titulo")),
            "nombre_teatro": (
                "id_teatro",
                lambda: get_min_id("theater", "nombre_teatro", "ciudad"),
            ),
            "numero_sala": (
                "id_sala",
                lambda: get_min_id("room", "titulo", "numero_sala"),
            ),
            "tipo": ("id_tipo_sala", lambda: get_min_id("room_type", "tipo")),
            "fecha": ("id_fecha", lambda: date_key(clean(row["fecha"]))),
        }
        return {
            name: lookup()
            for source, (name, lookup) in lookups.items()
            if source in row
        }


def _natural_key(values):
    return tuple(fold(value) if isinstance(value, str) else value for value in values)


def _key(row, key_set):
    parsers = {"fecha": moment, "numero_sala": whole} | dict.fromkeys(
        DIMENSION_ID_COLUMNS, whole
    )
    return tuple(
        parsers.get(name, clean)(clean(row.get(name))) for name in KEY_SETS[key_set - 1]
    )


def _parse_sale(row):
    cells = {name: clean(row[name]) for name in REQUIRED_COLUMNS}

    def parse_text(name, max_length):
        return cells[name] if cells[name] and len(cells[name]) <= max_length else None

    def parse_date(name):
        return moment(cells[name]) and moment(cells[name]).date()

    tickets = parse_bounded_count(cells["boletos_vendidos"], 2**31 - 1)
    price = money(cells["precio_boleto_cop"])
    has_valid_amounts = (
        tickets and price and 0 < price < 10**8 and tickets * price < 10**10
    )
    return {
        "film": (
            parse_text("titulo_pelicula", 200),
            parse_text("genero", 60),
            parse_text("clasificacion", 10),
            parse_bounded_count(cells["duracion_minutos"], 600),
            parse_date("fecha_estreno_pelicula"),
        ),
        "theater": (parse_text("nombre_teatro", 200), parse_text("ciudad", 100)),
        "zone": parse_text("zona", 100),
        "room": (
            parse_text("titulo_pelicula", 100),
            parse_bounded_count(cells["numero_sala"], 2**31 - 1),
            parse_bounded_count(cells["capacidad_sala"], 1000),
        ),
        "date": (parse_date("fecha_funcion"),),
        "room_type": (room_type(cells["tipo_sala"]),),
        "amounts": (tickets, price) if has_valid_amounts else (None, None),
    }
