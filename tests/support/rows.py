"""Factories for synthetic rows with sensible defaults, and for test data directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starlift.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

FIXED_TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9)
_AUDIT_FIELDS = {"created_at": FIXED_TIMESTAMP, "created_by": "test"}
ROOM_TYPES = [
    {"room_type_id": room_type_id, "room_type": name}
    for room_type_id, name in enumerate(["2D", "3D", "VIP", "XD"], start=1)
]


def make_sale(**changes) -> dict:
    """Return a valid raw row of the main sales feed, with `changes` applied as overrides."""
    return {
        "id_fact": "1",
        "titulo_pelicula": "El faro",
        "genero": "Drama",
        "clasificacion": "Todos",
        "duracion_minutos": "100",
        "fecha_estreno_pelicula": "2020-01-02",
        "nombre_teatro": "Cine Sol",
        "ciudad": "Bogotá",
        "zona": "Centro",
        "numero_sala": "1",
        "capacidad_sala": "100",
        "tipo_sala": "2D",
        "fecha_funcion": "2020-03-02",
        "ano": "2020",
        "mes": "3",
        "dia_semana": "Lunes",
        "es_fin_semana": "False",
        "trimestre": "1",
        "boletos_vendidos": "50",
        "precio_boleto_cop": "10",
        "ingreso_total_cop": "500",
    } | changes


def delivery(
    source_file: str, *sales: Mapping, received_at: datetime = FIXED_TIMESTAMP
) -> list[dict]:
    return [
        {
            "source_file": source_file,
            "line_no": line_no,
            "received_at": received_at,
            **sale,
        }
        for line_no, sale in enumerate(sales, start=1)
    ]


def make_film(film_id: int, title: str = "El faro", **changes) -> dict:
    details = {"genre": "Drama", "rating": "Todos", "runtime": 100}
    release_info = {"release_date": date(2020, 1, 2)}
    return (
        {"film_id": film_id, "title": title}
        | details
        | release_info
        | _AUDIT_FIELDS
        | changes
    )


def make_theater(
    theater_id: int, name: str = "Cine Sol", city: str = "Bogotá", zone="Centro"
) -> dict:
    return {
        "theater_id": theater_id,
        "theater": name,
        "city": city,
        "zone_name": zone,
    } | _AUDIT_FIELDS


def make_room(
    room_id: int, capacity: int = 100, title: str = "El faro", number: int = 1
) -> dict:
    natural_key = {"room_title": title, "room_number": number, "capacity": capacity}
    return {"room_id": room_id} | natural_key | _AUDIT_FIELDS


def day(text: str, **changes) -> dict:
    show_date = date.fromisoformat(text)
    return {
        "date_id": int(text.replace("-", "")),
        "show_date": show_date,
        "show_year": show_date.year,
        "show_month": show_date.month,
        "show_day": show_date.day,
        "weekday_name": show_date.strftime("%A"),
    } | changes


def make_fact(
    sale_id: int,
    show_date: str = "2020-03-02",
    tickets: int = 50,
    price="10",
    **changes,
) -> dict:
    return {
        "sale_id": sale_id,
        **dict.fromkeys(["film_id", "theater_id", "room_id", "room_type_id"], 1),
        "date_id": int(show_date.replace("-", "")),
        "tickets": tickets,
        "price": Decimal(price),
        "revenue": tickets * Decimal(price),
        "loaded_at": datetime.fromisoformat(show_date),
    } | changes


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_data(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_star_schema(
    data_dir: Path, facts: Sequence[Mapping], **tables: Sequence[Mapping]
) -> str:
    """Write `facts`, matching `dim_date` rows and defaults for other dimensions not in `tables`."""
    show_dates = sorted(
        {date.fromisoformat(str(row["date_id"])).isoformat() for row in facts}
    )
    defaults = {
        "dim_film": [make_film(1)],
        "dim_theater": [make_theater(1)],
        "dim_room": [make_room(1)],
        "dim_date": list(map(day, show_dates)),
        "dim_room_type": ROOM_TYPES,
    }
    return write_data(data_dir, fact_sales=facts, **(defaults | tables))
