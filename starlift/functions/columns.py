"""A decorator for functions that build single-column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col


def takes_names(build: Callable[[Column], Column]) -> Callable[[Column | str], Column]:
    """Let `build` accept a column name as well as a Column, like Spark's built-in functions.

    Each expression node requires a JVM call, and validating a feed needs hundreds. Expressions are
    therefore cached by column name, which saves streaming jobs that overhead in every micro-batch.
    """

    @lru_cache(maxsize=512)
    def build_from_name(name: str) -> Column:
        return build(col(name))

    @wraps(build)
    def wrapper(column: Column | str) -> Column:
        return build_from_name(column) if isinstance(column, str) else build(column)

    return wrapper
