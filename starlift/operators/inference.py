"""Column type inference from text, for any number of files in a single aggregation.

Input is in long format, one row per cell, so files with different schemas are processed together
and no type decision goes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from starlift.functions.cells import flag, moment, number, whole
from starlift.functions.ratios import percent
from starlift.functions.text import cleaned

# Minimum percentage of rows, including nulls, that must convert for a type to be inferred.
CONVERSION_THRESHOLD_PERCENT = 70

# A column is inferred as a timestamp only if its name contains one of these keywords.
DATE_KEYWORDS = ("fecha", "date", "fec", "dt", "time", "dia", "mes", "ano")

# Maps each inferred type to the Spark type that stores it.
SPARK_TYPES = {
    "flag": "bigint",
    "integer": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

# Fast path: an unsigned integer in canonical form needs no further checks.
_UNSIGNED_INT_PATTERN = r"\A(?:0|[1-9]\d{0,17})\z"
# Numbers and dates start with a digit, a sign or a decimal point, all of which sort before this.
_CHAR_AFTER_DIGITS = ":"
_OTHER, _FLAG, _DATE, _WHOLE, _FRACTION = range(5)


def unpivot_cells(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `value_cols` to one row per cell, with `id_cols`, `column_name` and `raw_text`."""
    return df.unpivot(list(id_cols), list(value_cols), "column_name", "raw_text")


def infer_types(
    cells_df: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Infer the type of each `column_name` from its `raw_text` values, grouped by `group_cols`.

    Returns `inferred_type`, `row_count`, `longest_cell`, `filled_cells`, `number_cells`,
    `date_cells` and `converted_cells`. `verbatim` is true if cleaning and conversion are known to
    leave the column unchanged. `extra_sums` adds sums of expressions over the cleaned value, `text`.
    Counts are aggregated map-side, so only one row per column and task is shuffled.
    """
    group_keys = [*group_cols, "column_name"]
    raw, text, kind, inferred_type = map(
        col, ("raw_text", "text", "kind", "inferred_type")
    )
    classified_df = (
        cells_df.select(
            *group_keys,
            raw,
            ((raw < _CHAR_AFTER_DIGITS) & raw.rlike(_UNSIGNED_INT_PATTERN)).alias(
                "is_count"
            ),
        )
        .withColumn("text", when(col("is_count"), raw).otherwise(cleaned("raw_text")))
        .withColumn(
            "kind", when(col("is_count"), _WHOLE).otherwise(_classify_cell("text"))
        )
    )
    conditions = {
        "filled_cells": text.isNotNull(),
        "flag_cells": kind == _FLAG,
        "number_cells": kind.isin(_WHOLE, _FRACTION),
        "whole_cells": kind == _WHOLE,
        "date_cells": kind == _DATE,
        "count_cells": col("is_count").eqNullSafe(True),
        "unclean_cells": ~text.eqNullSafe(raw),
    }
    indicators = {name: condition.cast("int") for name, condition in conditions.items()}
    counts_df = classified_df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        F.max(length(text)).alias("longest_cell"),
        *(
            F.sum(expr).alias(name)
            for name, expr in {**indicators, **(extra_sums or {})}.items()
        ),
    )
    canonical_count = (
        when(inferred_type == "string", col("filled_cells"))
        .when(inferred_type == "integer", col("count_cells"))
        .when(inferred_type == "double", col("number_cells"))
    )
    is_verbatim = (col("unclean_cells") == 0) & canonical_count.eqNullSafe(
        col("filled_cells")
    )
    converted_count = (
        when(inferred_type.isin("integer", "double"), col("number_cells"))
        .when(inferred_type == "timestamp", col("date_cells"))
        .otherwise(col("filled_cells"))
    )
    return (
        counts_df.withColumn("inferred_type", _inferred_type_expr())
        .withColumn("converted_cells", converted_count)
        .withColumn("verbatim", is_verbatim)
        .drop("flag_cells", "whole_cells", "count_cells", "unclean_cells")
    )


def normalize_for_type(text: Column, inferred_type: Column) -> Column:
    """Return a cleaned value as a canonical string for its type, or null if it does not convert.

    The result can be cast losslessly to the corresponding type in `SPARK_TYPES`.
    """
    return (
        when(inferred_type == "string", text)
        .when(inferred_type == "integer", whole(text).cast("string"))
        .when(inferred_type == "double", when(number(text).isNotNull(), text))
        .when(inferred_type == "timestamp", moment(text).cast("string"))
        .otherwise(flag(text).cast("string"))
    )


def nulls_after_conversion(types_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report total and coerced null counts for columns with nulls, given `infer_types` output."""
    null_count = col("row_count") - col("converted_cells")
    return types_df.filter(null_count > 0).select(
        *group_cols,
        "column_name",
        null_count.alias("null_count"),
        (col("filled_cells") - col("converted_cells")).alias("coerced_count"),
        percent(null_count, col("row_count")).alias("null_pct"),
    )


def _classify_cell(text_col: str) -> Column:
    """Classify a cleaned value. The kinds are mutually exclusive, so checks stop at the first match."""
    return (
        when(
            col(text_col) >= _CHAR_AFTER_DIGITS,
            when(flag(text_col).isNull(), _OTHER).otherwise(_FLAG),
        )
        .when(moment(text_col).isNotNull(), _DATE)
        .when(number(text_col).isNull(), _OTHER)
        .when(whole(text_col).isNull(), _FRACTION)
        .otherwise(_WHOLE)
    )


def _inferred_type_expr() -> Column:
    threshold = col("row_count") * CONVERSION_THRESHOLD_PERCENT
    is_numeric = col("number_cells") * 100 >= threshold
    has_date_keyword = col("column_name").rlike("(?i)" + "|".join(DATE_KEYWORDS))
    return (
        when(col("flag_cells") == col("row_count"), "flag")
        .when(is_numeric & (col("whole_cells") == col("number_cells")), "integer")
        .when(is_numeric, "double")
        .when(has_date_keyword & (col("date_cells") * 100 >= threshold), "timestamp")
        .otherwise("string")
    )
