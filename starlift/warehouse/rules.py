"""Constraints on warehouse columns and the rules for parsing them from the main feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, length, upper, when

from starlift.functions.cells import day, money, number, whole
from starlift.functions.columns import takes_names
from starlift.schemas import ROOM_TYPE_IDS

_MAX_INT = 2_147_483_647

CellParser = Callable[[Column | str], Column]
Test = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """Parsing and validation rule for a warehouse column of type `sql_type`.

    `read` parses the cleaned feed column `cell`, and `within` is the constraint on the result.
    """

    cell: str
    sql_type: str
    read: CellParser
    within: Test
    recognize: CellParser | None = None

    def well_formed(self, text: Column | str) -> Column:
        """Return whether a cleaned value has the expected format, ignoring range and length."""
        return (self.recognize or self.read)(text).isNotNull()

    def accepted(self, value: Column) -> Column:
        """Cast a parsed value to `sql_type`, returning null if it violates the constraint."""
        return when(self.within(value), value.try_cast(self.sql_type))


@takes_names
def _identity(text: Column) -> Column:
    return text


def _text(source_column: str, max_length: int) -> Rule:
    return Rule(
        source_column, "string", _identity, lambda text: length(text) <= max_length
    )


def _positive_int_rule(source_column: str, max_value: int) -> Rule:
    return Rule(source_column, "int", whole, lambda value: value.between(1, max_value))


def _date(source_column: str) -> Rule:
    return Rule(source_column, "date", day, isnotnull)


RULES = {
    "title": _text("titulo_pelicula", 200),
    "genre": _text("genero", 60),
    "rating": _text("clasificacion", 10),
    "runtime": _positive_int_rule("duracion_minutos", 600),
    "release_date": _date("fecha_estreno_pelicula"),
    "theater": _text("nombre_teatro", 200),
    "city": _text("ciudad", 100),
    "zone_name": _text("zona", 100),
    "room_title": _text("titulo_pelicula", 100),
    "room_number": _positive_int_rule("numero_sala", _MAX_INT),
    "capacity": _positive_int_rule("capacidad_sala", 1000),
    "room_type": Rule(
        "tipo_sala", "string", upper, lambda label: label.isin(*ROOM_TYPE_IDS)
    ),
    "show_date": _date("fecha_funcion"),
    "weekday_name": _text("dia_semana", 20),
    "tickets": _positive_int_rule("boletos_vendidos", _MAX_INT),
    "price": Rule(
        "precio_boleto_cop",
        "decimal(10,2)",
        money,
        lambda price: (price > 0) & (price < 10**8),
        recognize=number,
    ),
}

# The 15 source columns a feed must have in order to be synced.
REQUIRED_CELLS = tuple(dict.fromkeys(rule.cell for rule in RULES.values()))

LIMITS: dict[str, Test] = {
    **{column: rule.within for column, rule in RULES.items()},
    "revenue": lambda revenue: revenue < 10**10,
}


def revenue_of(tickets: Column, price: Column) -> Column:
    """Return tickets times price, or null if it overflows the fact table's revenue type."""
    return (tickets * price).try_cast("decimal(12,2)")
