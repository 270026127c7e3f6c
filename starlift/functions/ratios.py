"""Ratio expressions that safely handle zero or null denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles: null if `numerator` is null, otherwise 0 if `denominator` is 0 or null."""
    quotient = try_divide(numerator.cast("double"), denominator.cast("double"))
    return when(numerator.isNotNull(), coalesce(quotient, lit(0.0)))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `ratio` as a percentage.

    Amounts are divided as whole cents, so floating-point error cannot put an exact 40% below 40.
    """
    return ratio(numerator * 10_000, denominator * 100)


def growth_percent(current: Column, prior: Column) -> Column:
    """Return the percent change: 0 if `prior` is 0 or null, otherwise -100 if `current` is null."""
    return percent(coalesce(current, lit(0)) - coalesce(prior, lit(0)), prior)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the inclusive range from `lower_bound` to `upper_bound`."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
