"""Column expressions over whole texts, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """The column `text`, empty where it is null."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once even if `body` uses it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return aggregate(
        numbers, lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The sums of all prefixes of an array, by doubling, as appending to an array would copy it."""
    strides = transform(sequence(lit(0), lit(30)), lambda n: F.pow(2, n).cast("int"))

    def widened(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda own, at: own + zeroifnull(get(sums, at - stride)))

    def summed(values: Column) -> Column:
        return aggregate(F.filter(strides, lambda n: n < size(values)), values, widened)

    return let(numbers, summed)


def find_matches(text: Column, pattern: str) -> Column:
    """The `start`, `end` and `value` of each match of a pattern that never matches empty text.

    Positions are code points from 0, and the end is exclusive.
    """

    def match(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def placed(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        found = zip_with(values, prefix_sums(steps), match)
        return when(size(values) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have the same names.

    The struct is computed once per row, however many later filters and projections use it.
    """
    added = {name.lower() for name in rows.select(fields).schema[0].dataType.names}
    others = (
        name.replace("`", "``") for name in rows.columns if name.lower() not in added
    )
    return rows.select(*(f"`{name}`" for name in others), inline(array(fields)))
