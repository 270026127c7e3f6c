"""Tests for the cleaning and parsing functions. All malformed inputs are synthetic."""

import random
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starlift.functions.cells import date_key, day, flag, moment, money, number, whole
from starlift.functions.headers import sanitize_column_names
from starlift.functions.ratios import growth_percent, percent
from starlift.functions.text import WHITESPACE, cleaned, dataset_of, folded, is_blank
from tests.support import model
from tests.support.compare import collect_sorted_tuples


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
    return [
        value
        for _, value in collect_sorted_tuples(
            df.select("position", function("text").alias("out"))
        )
    ]


def generate_random_strings(tokens, max_tokens=6, count=4000):
    rng = random.Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


EXAMPLES = {
    cleaned: {
        " a\r\nb\t": "a  b",
        "\xa0None ": None,
        "NONE": "NONE",
        "NaN": "NaN",
        "": None,
    },
    folded: {
        "Bogotá": "bogota",
        "BOGOTA\N{COMBINING ACUTE ACCENT}": "bogota",
        "Ñ ß": "n ß",
    },
    dataset_of: {"2024.01/ventas.v2.CSV": "ventas.v2", "a.b/c": "c", ".csv": ""},
    number: {
        "1.25e4": 12500.0,
        ".5": 0.5,
        "2D": None,
        "NaN": None,
        "12,5": None,
        "1e999": None,
    },
    whole: {
        "120.0": 120,
        "+7": 7,
        "007": 7,
        "1.5e1": 15,
        "1.5": None,
        "9007199254740993": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.000000000000000000000000001": None,
        "1e-999999999": None,
        "0e999999999": 0,
    },
    money: {
        "0.004": Decimal("0.00"),
        "0.005": Decimal("0.01"),
        "-1.005": Decimal("-1.01"),
        "1e-999999999": Decimal("0.00"),
        "1e10": None,
        "$ 9.500": None,
    },
    moment: {
        "03/04/2024": datetime(2024, 4, 3),
        "3-4-2024T19:30": datetime(2024, 4, 3, 19, 30),
        "2024-02-29 01:02:03": datetime(2024, 2, 29, 1, 2, 3),
        "31/02/2024": None,
        "2024-4-3": None,
        "0000-01-01": None,
        "2024-04-03 24:00": None,
        "2024": None,
    },
    flag: {"TRUE": 1, "false": 0, "yes": None, "1": None},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    examples = EXAMPLES[function] | {None: None}
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples)))
        == examples
    )


def test_text_cleaning_matches_reference_and_is_idempotent(spark):
    texts = generate_random_strings(
        [*WHITESPACE, *"aé🎬", "nan", "None", "\N{ZERO WIDTH SPACE}"], 4
    )
    results = apply_column_function(spark, cleaned, texts)
    assert results == list(map(model.clean, texts))
    assert apply_column_function(spark, cleaned, results) == results
    assert apply_column_function(spark, is_blank, texts) == [
        text is None for text in results
    ]


def test_case_and_accent_folding_matches_reference_for_unicode_3_2(spark):
    category = unicodedata.ucd_3_2_0.category
    characters = [
        c for c in map(chr, range(1, 0x30000)) if category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert apply_column_function(spark, folded, texts) == list(map(model.fold, texts))


def test_compatibility_ideographs_and_hebrew_forms_normalize_to_base_characters(spark):
    texts = ["\uf900", "\ufb2a", "\u05e9\u05c1"]
    assert apply_column_function(spark, folded, texts) == ["\u8c48", "\u05e9", "\u05e9"]


def test_number_parsing_matches_reference(spark):
    texts = generate_random_strings([*"0159.+-eE d٣", "00", "999999999", "005"])
    amounts = [
        None if value and abs(value) >= 1e10 else value
        for value in map(model.money, texts)
    ]
    assert apply_column_function(spark, number, texts) == list(map(model.number, texts))
    assert apply_column_function(spark, whole, texts) == list(map(model.whole, texts))
    assert apply_column_function(spark, money, texts) == amounts


def test_date_parsing_matches_reference(spark):
    rng = random.Random(5)
    parts = ["0", "1", "02", "12", "13", "29", "31", "2023", "2024", "0001"]
    times = ["", "", "", " 19:30", "T23:59:59", " 7:30", " 19:60", " 19:30:60", "Z"]
    texts = [
        rng.choice("-/.").join(rng.choices(parts, k=3)) + rng.choice(times)
        for _ in range(6000)
    ]
    timestamps = list(map(model.moment, texts))
    assert apply_column_function(spark, moment, texts) == timestamps
    assert apply_column_function(spark, day, texts) == [
        ts and ts.date() for ts in timestamps
    ]
    date_keys = apply_column_function(spark, lambda text: date_key(day(text)), texts)
    assert date_keys == list(map(model.date_key, texts))


def test_ratios_handle_nulls_zeros_and_decimals(spark):
    amounts = [("1", "0"), ("1", None), (None, "4"), ("0.58", "1.45")]
    df = spark.createDataFrame(amounts, "part string, total string")
    part, total = (col(name).cast("decimal(22,2)") for name in df.columns)
    ratios = df.select(percent(part, total), growth_percent(part, total)).collect()
    assert list(map(tuple, ratios)) == [(0, 0), (0, 0), (None, -100), (40, -60)]


def test_sanitizes_column_names():
    header = [
        "Año de Venta",
        "% Descuento",
        "Nº Caja",
        "???",
        "Ciudad",
        "Ciudad",
        "CIUDAD ",
    ]
    names = [
        "ano_de_venta",
        "descuento",
        "no_caja",
        "columna_3",
        "ciudad",
        "ciudad_1",
        "ciudad",
    ]
    assert sanitize_column_names(header) == names


@given(st.lists(st.text(), max_size=6))
def test_column_name_sanitization_matches_reference_and_is_idempotent(header):
    names = sanitize_column_names(header)
    assert names == model.column_names(header)
    assert all(sanitize_column_names([name]) == [name] for name in names)
