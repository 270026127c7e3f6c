"""Text cleaning and normalization using built-in Spark expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    decode,
    floor,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from starlift.functions.columns import takes_names

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that export tools write for missing values.
NULL_TOKENS = ("nan", "None")

STAGING_PREFIX = "stg_"

_NULL_TOKEN_PATTERN = f"(?:{'|'.join(NULL_TOKENS)})"
_BLANK_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*+{_NULL_TOKEN_PATTERN}?\p{{IsWhite_Space}}*+\z"
)
_ALREADY_CLEAN_PATTERN = rf"\A(?!{_NULL_TOKEN_PATTERN}\z)[!-~][^\t\r\n]*+(?<=[!-~])\z"
_LAST_COMPOSED_CODE_POINT = 0x2FA1D

# Hangul syllables decompose algorithmically, using these base code points and jamo counts.
_SYLLABLE = 0xAC00
_LEAD = 0x1100
_VOWEL = 0x1161
_TAIL = 0x11A7
_VOWELS, _TAILS = 21, 28
_HANGUL_SYLLABLE_PATTERN = r"[\x{AC00}-\x{D7A3}]"


@takes_names
def cleaned(text: Column) -> Column:
    """Trim whitespace, replace each inner tab, CR or LF with a space, and convert blanks to null.

    Most cells are already clean, and a single regex check is three times cheaper than the rewrite.
    """
    normalized = translate(btrim(text, lit(WHITESPACE)), "\t\r\n", "   ")
    return when(text.rlike(_ALREADY_CLEAN_PATTERN), text).when(
        ~text.rlike(_BLANK_PATTERN), normalized
    )


@takes_names
def is_blank(text: Column) -> Column:
    """Check whether a cell is null, empty, whitespace-only or one of the `NULL_TOKENS`."""
    return isnull(text) | text.rlike(_BLANK_PATTERN)


@takes_names
def folded(text: Column) -> Column:
    """Strip accents and lowercase the text, so that `Bogotá` and `BOGOTA` compare equal.

    Applies canonical decomposition (NFD) and removes combining marks, since Spark has no built-in
    function for this.
    """
    hangul_decomposed = array_join(transform(split(text, ""), _decompose_hangul), "")
    decomposed = when(
        text.rlike(_HANGUL_SYLLABLE_PATTERN), hangul_decomposed
    ).otherwise(text)
    unaccented = regexp_replace(
        translate(decomposed, *_build_base_letter_mapping()), r"\p{M}", ""
    )
    is_ascii = length(text) == octet_length(text)
    return lower(when(is_ascii, text).otherwise(unaccented))


@takes_names
def dataset_of(path: Column) -> Column:
    """Extract the dataset name: the file's base name without its last extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.[^.]*+\z", "")


def get_staging_table_name(dataset: Column, prefix: str = STAGING_PREFIX) -> Column:
    """Return the staging table name for a dataset."""
    if "/" in prefix:
        raise ValueError(f"The staging prefix {prefix!r} must not hold a slash")
    return concat(lit(prefix), dataset)


def _decompose_hangul(character: Column) -> Column:
    syllable_index = F.ascii(character) - _SYLLABLE
    code_points = (
        floor(syllable_index / (_VOWELS * _TAILS)) + _LEAD,
        floor(syllable_index / _TAILS) % _VOWELS + _VOWEL,
        when(syllable_index % _TAILS > 0, syllable_index % _TAILS + _TAIL),
    )
    jamo = decode(unhex(concat_ws("", *map(F.hex, code_points))), "UTF-16BE")
    return when(character.rlike(_HANGUL_SYLLABLE_PATTERN), jamo).otherwise(character)


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build the `translate` arguments that map composed characters to their base letters.

    Covers characters that decompose into one letter plus any combining marks. Hangul syllables are
    excluded because they decompose into several letters.
    """
    base_by_character = {}
    for character in map(chr, range(_LAST_COMPOSED_CODE_POINT + 1)):
        if (decomposed := unicodedata.normalize("NFD", character)) != character:
            letters = [
                part for part in decomposed if unicodedata.category(part)[0] != "M"
            ]
            if len(letters) == 1:
                base_by_character[character] = letters[0]
    composed = "".join(base_by_character)
    base_letters = "".join(base_by_character.values())
    assert len(composed) == len(base_letters)
    return composed, base_letters
