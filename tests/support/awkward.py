"""Generate a synthetic dataset full of edge cases and intentionally malformed records."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.files import csv_bytes, json_bytes, xlsx_bytes
from tests.support.rows import (
    ROOM_TYPES,
    FIXED_TIMESTAMP,
    day,
    make_fact,
    make_film,
    make_room,
    make_sale,
    make_theater,
    write_data,
)

_COMBINING_ACUTE_ACCENT = "\N{COMBINING ACUTE ACCENT}"
_NULL_LIKE_VALUES = [None, "", " ", "nan", "None", "NONE"]
_TITLES = [
    "El faro",
    "EL FARO",
    "Él faro",
    f"E{_COMBINING_ACUTE_ACCENT}l faro",
    "La ola",
    "星の ola",
    "1917",
    "🎬",
]
_THEATERS = [
    "Cine Sol",
    "CINE SOL",
    "Cine Luna",
    "Salón Mar",
    "Salon Mar",
    "Cine Tarde",
]
_CITIES = ["Bogotá", "BOGOTA", "Cali", "Pasto"]
_DATES = [
    "2020-03-02",
    "2/3/2020",
    "02-03-2020 19:30",
    "2020-02-29T23:59:59",
    "28/2/2021",
]
_EDGE_CASE_DATES = [
    "31/02/2020",
    "2020-3-2",
    "2020-03-02 24:00",
    "2/3-2020",
    "45210",
    "9999-12-31",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "1.5",
    "2D",
    "NaN",
    "12,5",
    "1e2",
    "+7",
    "007",
    "1e400",
    "2147483648",
]
_PRICES = ["10", "10.00", "1e1", "10.004", "12500.5"]
_EDGE_CASE_PRICES = [
    "0.004",
    "0.005",
    "99999999.994",
    "99999999.995",
    "1e30",
    "$ 9.500",
    "12000d",
]

# Maps each column to (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "id_fact": ([str(i) for i in range(25)], ["3.0", "x"]),
    "titulo_pelicula": (
        _TITLES,
        ["t" * 100, "t" * 101, "t" * 201, "El\r\nfaro", _COMBINING_ACUTE_ACCENT],
    ),
    "genero": (["Drama", "drama"], ["Terror", "g" * 61]),
    "clasificacion": (["Todos"], ["12", "r" * 11]),
    "duracion_minutos": (["100", "100.0"], [*_EDGE_CASE_NUMBERS, "600", "601"]),
    "fecha_estreno_pelicula": (
        ["2020-01-02", "2/1/2020"],
        [*_EDGE_CASE_DATES, "1500-01-01"],
    ),
    "nombre_teatro": (_THEATERS, ["n" * 201]),
    "ciudad": (_CITIES, ["c" * 101]),
    "zona": ([None] * 12 + ["Sur"], ["Norte", "SUR", "z" * 101]),
    "numero_sala": (["1"], [*_EDGE_CASE_NUMBERS, "2147483647"]),
    "capacidad_sala": (["100"], [*_EDGE_CASE_NUMBERS, "1000", "1001"]),
    "tipo_sala": (["2D", "2d", "xd"], ["Vip", "4D", "2 D"]),
    "fecha_funcion": (_DATES, _EDGE_CASE_DATES),
    "dia_semana": (["Lunes", "lunes"], ["d" * 21]),
    "es_fin_semana": (["True", "false"], []),
    "boletos_vendidos": (["50", "50.0", "200"], [*_EDGE_CASE_NUMBERS, "2147483647"]),
    "precio_boleto_cop": (_PRICES, _EDGE_CASE_PRICES),
    "ingreso_total_cop": (["500", "500.004", "500.005"], ["-3", "9999999999.995"]),
}


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    chance = random.Random(seed)
    return write_data(
        data_dir,
        **_generate_star_schema(chance),
        wide_sales=_generate_feed(chance, _generate_wide_row),
        keyed_sales=_generate_feed(chance, _generate_keyed_row),
        named_sales=_generate_feed(chance, _generate_named_row),
        landing_files=[
            {"file_path": path, "modified_at": FIXED_TIMESTAMP, "file_bytes": content}
            for path, content in _generate_files(chance).items()
        ],
        landing_drops=_generate_monthly_batches(chance),
    )


def _generate_monthly_batches(chance: random.Random) -> list[dict]:
    """Generate two monthly batches with repeated file names and interdependent sales and lookups."""
    named_row = {
        "titulo": "Nueva",
        "nombre_teatro": "Cine Sol",
        "numero_sala": 1,
        "tipo": "2D",
    }
    named_row |= {"fecha": "2/3/2020"}
    new_film_sale = make_sale(titulo_pelicula="Nueva")
    fixed_files = {
        "m fact_ventas_boletos.csv": csv_bytes([named_row]),
        "n fact_ventas_boletos.csv": csv_bytes([new_film_sale]),
        "o fact_ventas_boletos.csv": csv_bytes([named_row]),
        "p fact_ventas_boletos.csv": csv_bytes(
            [new_film_sale | named_row | {"boletos_vendidos": "7"}]
        ),
        "q.csv": csv_bytes(
            [make_sale(titulo_pelicula="t" * 101), make_sale(boletos_vendidos="8")]
        ),
    }
    april = datetime(2025, 4, 30, 23, 59)
    june = datetime(2025, 6, 1)
    drops = [
        (dropped_at, *file)
        for dropped_at in (april, june)
        for file in fixed_files.items()
    ][:-1]
    for dropped_at in (april, june, june):
        drops += [
            (dropped_at, *file)
            for file in _generate_files(chance).items()
            if chance.random() < 0.7
        ]
    return [
        {
            "drop_id": -i,
            "dropped_at": dropped_at,
            "file_path": path,
            "file_bytes": content,
        }
        for i, (dropped_at, path, content) in enumerate(drops)
    ]


def _generate_star_schema(chance: random.Random) -> dict[str, list[dict]]:
    """Generate fact and dimension tables containing edge cases.

    Covers duplicate natural keys, constraint violations, orphaned rows, ties, leap days
    and a partial final year.
    """
    dates = "2019-02-28 2019-06-15 2019-12-31 2020-02-28 2020-02-29 2020-03-02 2020-06-30".split()
    dates += "2021-02-01 2021-02-28 2021-06-30 2021-07-01 2022-01-01 2022-02-28".split()
    facts = [
        make_fact(
            3 * i,
            chance.choice([*dates, "2018-01-01"]),
            tickets=chance.choice([50, 50, 70, 200, 0]),
            price=chance.choice(["10", "10", "12500.50", "0"]),
            film_id=chance.choice([1, 1, 2, 3, 4, 5, 99]),
            theater_id=chance.choice([1, 1, 2, 3, 4, 99]),
            room_id=chance.choice([1, 1, 1, 2, 3, 4, 99]),
            room_type_id=chance.choice([1, 1, 2, 3, 3, 9]),
            loaded_at=datetime(2020, 12, 31)
            + timedelta(days=chance.choice([0, 1, 365, 366])),
        )
        for i in range(300)
    ]
    return {
        "fact_sales": [
            *facts,
            make_fact(1000, date_id=7),
            make_fact(1001, "2019-06-15", theater_id=5),
        ],
        "dim_film": [
            make_film(1),
            make_film(2, "EL FARO"),
            make_film(3, runtime=601, genre="Terror"),
            make_film(4, "La ola", release_date=date(2021, 2, 28)),
            make_film(5, "La olas", release_date=date(2021, 2, 28)),
            make_film(6, " ", genre=""),
        ],
        "dim_theater": [
            make_theater(1),
            make_theater(2, city="BOGOTA", zone="Sur"),
            make_theater(3, "Cine Luna", "Cali"),
            make_theater(4, "Cine Sol", "Cali", "Norte"),
            make_theater(5, "Cine Viejo", "Neiva"),
            make_theater(6, "Cine Nuevo", "c" * 101),
        ],
        "dim_room": [
            make_room(1),
            make_room(2, title="el faro"),
            make_room(3, capacity=0),
            make_room(4, capacity=280, title="La ola"),
            make_room(5),
        ],
        "dim_date": [
            *map(day, dates),
            day("2020-06-30", date_id=7, show_year=1, weekday_name="d" * 21),
        ],
        "dim_room_type": ROOM_TYPES[:3],
    }


def _generate_cell(
    chance: random.Random, column: str, edge_case_rate: float = 0.03
) -> str | None:
    typical_values, edge_cases = _VALUES_BY_COLUMN[column]
    text = chance.choice(
        edge_cases + _NULL_LIKE_VALUES
        if chance.random() < edge_case_rate
        else typical_values
    )
    if text and chance.random() < 0.05:
        return (
            chance.choice(["\t", "\N{NO-BREAK SPACE}", " "])
            + text
            + chance.choice(["", "\r\n"])
        )
    return text


def _generate_wide_row(chance: random.Random) -> dict:
    if chance.random() < 0.03:
        return dict.fromkeys(make_sale(), chance.choice([None, " "]))
    edge_case_rate = chance.choice([0, 0, 0.05, 0.3])
    return make_sale(
        **{
            column: _generate_cell(chance, column, edge_case_rate)
            for column in _VALUES_BY_COLUMN
        }
    )


def _generate_keyed_row(chance: random.Random) -> dict:
    def choose_foreign_key(*valid_ids: int) -> int | None:
        return (
            chance.choice([None, 0, 99])
            if chance.random() < 0.08
            else chance.choice(valid_ids)
        )

    row = {
        "id_fact": chance.choice([None, *range(150)]),
        "id_pelicula": choose_foreign_key(1, 2),
        "id_teatro": choose_foreign_key(1, 3),
        "id_sala": choose_foreign_key(1, 4),
        "id_fecha": choose_foreign_key(20200302, 20210228, 7),
        "id_tipo_sala": choose_foreign_key(1, 3),
        "boletos_vendidos": chance.choice(
            [50, 50, 50, 200, 0, -1, 2**31, 2**63 - 1, None]
        ),
        "precio_boleto": _generate_cell(chance, "precio_boleto_cop", 0.2),
        "ingreso_total": chance.choice([500.0, None]),
        "fecha_carga": chance.choice([FIXED_TIMESTAMP, None]),
    }
    if chance.random() < 0.1:
        return dict.fromkeys(row) | chance.choice([{}, {"ingreso_total": float("nan")}])
    return row


def _generate_named_row(chance: random.Random) -> dict:
    row = {
        "titulo": chance.choice(["El faro", _generate_cell(chance, "titulo_pelicula")]),
        "nombre_teatro": chance.choice(
            ["Cine Sol", _generate_cell(chance, "nombre_teatro")]
        ),
        "ciudad": _generate_cell(chance, "ciudad"),
        "numero_sala": chance.choice([1, 1, 1, 1, 2, None]),
        "tipo": _generate_cell(chance, "tipo_sala", 0.1),
        "fecha": _generate_cell(chance, "fecha_funcion", 0.2),
        "boletos_vendidos": chance.choice([50, -1, None]),
        "precio_boleto": _generate_cell(chance, "precio_boleto_cop", 0.2),
        "ingreso_total": 500.0,
    }
    return dict.fromkeys(row) if chance.random() < 0.05 else row


def _generate_feed(chance: random.Random, row_factory) -> list[dict]:
    file_names = [
        "ventas.csv",
        "ventas.XLSX",
        "Ventas.csv",
        "año 100%.v2.json",
        "007.csv",
        "sin_punto",
    ]
    rows = []
    for i in range(16):
        received_at = datetime(2020, 2, 1) + timedelta(days=30 * i, hours=i)
        path = f"{received_at:%Y.%m.%d}/{chance.choice(file_names)}"
        for line_no in range(1, chance.choice([2, 11, 40, 60])):
            lineage = {
                "source_file": path,
                "line_no": line_no,
                "received_at": received_at,
            }
            rows.append(lineage | row_factory(chance))
    return rows


def _generate_files(chance: random.Random) -> dict[str, bytes]:
    def generate_records(row_factory, *excluded_columns: str) -> list[dict]:
        rows = (row_factory(chance) for _ in range(chance.choice([10, 30])))
        dropped_columns = {*excluded_columns, "fecha_carga"}
        return [
            {column: row[column] for column in row if column not in dropped_columns}
            for row in rows
        ]

    def mangle_headers(rows: list[dict]) -> list[dict]:
        return [
            {f" {column.upper()}?": row[column] for column in reversed(row)}
            for row in rows
        ]

    return {
        "a ventas.csv": csv_bytes(generate_records(_generate_wide_row), ";"),
        "a ventas.json": json_bytes(
            mangle_headers(generate_records(_generate_wide_row))
        ),
        "a ventas.xlsx": xlsx_bytes(generate_records(_generate_wide_row)),
        "b [1] 100%+.CSV": b"\xef\xbb\xbf"
        + csv_bytes(mangle_headers(generate_records(_generate_wide_row)), "\t"),
        "c sin zona.csv": csv_bytes(generate_records(_generate_wide_row, "zona")),
        "Fact_Ventas_Boletos.csv": csv_bytes(generate_records(_generate_named_row)),
        "Fact_Ventas_Boletos.json": json_bytes(
            generate_records(_generate_named_row, "ciudad"), lines=True
        ),
        "fact_ventas_boletos.CSV": csv_bytes(generate_records(_generate_named_row)),
        "fact_ventas_boletos.csv": csv_bytes(
            generate_records(_generate_named_row, "titulo")
        ),
        "fact_ventas_boletos.json": json_bytes(
            generate_records(_generate_named_row, "fecha")
        ),
        "fact_ventas_boletos.xlsx": xlsx_bytes(generate_records(_generate_named_row)),
        "funciones.csv": csv_bytes(generate_records(_generate_named_row)),
        "funciones.xlsx": xlsx_bytes(generate_records(_generate_named_row)),
        "ids.csv": csv_bytes(generate_records(_generate_keyed_row)),
        "ids.json": json_bytes(
            generate_records(_generate_keyed_row, "ingreso_total"), lines=True
        ),
        "z año.csv": csv_bytes(generate_records(_generate_wide_row)),
        "z año.json": json_bytes(generate_records(_generate_wide_row), lines=True),
        "_ragged.csv": b'a,a,A,,???\n1\n\n1,2,3,4,5,\r\n"x\r\ny",NA,"",5" y,\\\n',
        ".nested.json": b' [{"b": {"x": [1.50, "\\u00e9"]}, "a": 1e3}, {}, {"A": true, "a": "NA"}]',
        "latin.csv": "año\n1\n".encode("latin-1"),
        "open quote.csv": b'a,b\n1,"2\n',
        "empty.csv": b"",
        "header only.csv": b"a,b\n",
        "cut.json": b'{"a": 1}\n{"a": ',
        "nothing.json": b"[]",
        "no cells 12:30.json": b"[{}, {}]",
        "cut.xlsx": xlsx_bytes(generate_records(_generate_named_row))[:-40],
        "old.xls": b"\xd0\xcf\x11\xe0",
        "notes.txt": b"a\n1\n",
        "csv": b"a\n1\n",
        "procesados/ids.csv": b"a\n1\n",
        "day=1/ids.csv": b"a\n1\n",
    }
