"""Parsers for cleaned text cells. Each returns null if the text is invalid for its type.

Every cast is guarded by a regex: Spark would otherwise parse `2D` as 2.0 and `2024` as a date, and
failed casts incur the cost of an exception per row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    regexp_replace,
    substring_index,
    upper,
    when,
    year,
)

from starlift.functions.columns import takes_names

_MONEY_TYPE = "decimal(12,2)"

_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_ZERO_PATTERN = r"\A[+-]?[0.]++(?:[eE]|\z)"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d{_TIME_PATTERN}\z"
_DAY_FIRST_PATTERN = rf"\A(\d\d?)([/-])(\d\d?)\2({_YEAR_PATTERN})({_TIME_PATTERN})\z"


@takes_names
def number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double."""
    value = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


@takes_names
def whole(text: Column) -> Column:
    """Parse an integer-valued number, such as `120.0`, `+7` or `1e3`, as a 64-bit integer."""
    decimal_value = text.try_cast("decimal(38,19)")
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(
            text.rlike(_PLAIN_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_NUMBER_PATTERN) | text.rlike(_PLAIN_DECIMAL_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(
            magnitude.between(1, 1e19) & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
    )


@takes_names
def money(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; null if its magnitude is >= 10^10."""
    amount = text.try_cast(_MONEY_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.rlike(_PLAIN_DECIMAL_PATTERN), amount)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        # Rescaling a decimal such as 1e-999999999 would never finish.
        .when(magnitude < 0.001, lit(0).cast(_MONEY_TYPE))
        .when(magnitude < 1e38, amount)
    )


@takes_names
def moment(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, `d/M/yyyy` or `d-M-yyyy`, with an optional time, as `timestamp_ntz`."""
    return _to_iso_string(text).try_cast("timestamp_ntz")


@takes_names
def day(text: Column) -> Column:
    """Parse a date from any format that `moment` accepts."""
    return _to_iso_string(text).try_cast("date")


@takes_names
def flag(text: Column) -> Column:
    """Parse `true` as 1 and `false` as 0, ignoring case."""
    return when(
        text.rlike(r"(?i)\A(?:true|false)\z"), text.cast("boolean").cast("bigint")
    )


def parse_category(text: Column, allowed_values: Iterable[str]) -> Column:
    """Return the uppercased text if it is in `allowed_values`, otherwise null."""
    category = upper(text)
    return when(category.isin(*allowed_values), category)


@takes_names
def date_key(date: Column) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("bigint")


def _to_iso_string(text: Column) -> Column:
    return when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1$5"),
    )
