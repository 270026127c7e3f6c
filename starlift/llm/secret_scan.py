"""Finding credentials in text, by their known forms and by how random a string looks.

Every long run of one character class is a candidate. A window slides over it, and its Shannon
entropy is kept up to date from the counts of the characters that enter and leave. So a key is found
even inside a long dull string, and one threshold serves all lengths. Only built-in functions run,
and nothing is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_sort,
    concat,
    element_at,
    instr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from starlift.llm.expressions import (
    let,
    find_matches,
    text_or_empty,
    with_struct_fields,
)
from starlift.llm.rows import repartition_if_small


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches are secrets if their `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of keys. A run of it is a secret if some `window` of it reaches `min_bits`."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold lies about two standard deviations below the entropy of one random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 3.5),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
)

# A word of a name. Letters of one case that fill a whole window are judged by their entropy.
_WORD_PATTERN = r"[A-Z]?[a-z]{2,19}+(?![a-z])|[A-Z]{2,19}+(?![A-Za-z])"

# Strings that look random and are no secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # Numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^(?:" + _WORD_PATTERN + r"|[0-9]{1,4}+(?!\p{Alnum})|[/_+-])++$",  # Names, paths
    r"^sha(256|384|512)-",  # Integrity hashes of packages and scripts
    r"(?i)example|placeholder|changeme|xxxxxxxx",  # Stand-ins in documentation
    r"(?i)abcdefghij|0123456789",  # Alphabets
)

# Sums of c * log2(c) are kept as whole multiples of this, so no error builds up along a string.
_ENTROPY_RESOLUTION = 2.0**-32


def find_secrets(
    docs: DataFrame,
    *,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`, the `kind`, `start` and `end` of each find, in place of any such column.

    Positions are code points from 0 and the end is exclusive. Finds are ordered by start, then as
    their kinds are listed; those of different kinds may overlap. A random-looking run is reported
    whole, unless a pattern of the `allow_list` is found in it. Known forms are never suppressed.

    A null or empty text has no finds. Rows are scanned one by one and on their whole `text` alone,
    so ids may be null or repeat.
    """
    text = text_or_empty()
    by_kind = [
        *(_find_pattern_spans(text, form) for form in forms),
        *(
            _find_high_entropy_spans(text, characters, allow_list)
            for characters in classes
        ),
    ]
    # The sort is stable, which keeps the kinds in order.
    secrets = array_sort(concat(*by_kind), lambda one, other: one.start - other.start)
    return with_struct_fields(
        repartition_if_small(docs), struct(secrets.alias("secrets"))
    )


def max_window_entropy(run: Column, characters: CharacterClass) -> Column:
    """The greatest entropy, in bits per character, of any window of a run that holds one."""
    alphabet = characters.alphabet
    width = characters.window
    weights = [
        0,
        *(round(n * math.log2(n) / _ENTROPY_RESOLUTION) for n in range(1, width + 1)),
    ]
    weight = lit(weights).cast("array<long>")

    def state(counts: Column, clumping: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), clumping.alias("clumping"), least.alias("least")
        )

    def counted(window: Column, symbol: Column, change: int) -> Column:
        count = element_at(window.counts, symbol)
        counts = concat(
            F.slice(window.counts, 1, symbol - 1),
            array(count + change),
            F.slice(window.counts, symbol + 1, len(alphabet)),
        )
        return state(
            counts,
            window.clumping + weight[count + change] - weight[count],
            window.least,
        )

    def least_so_far(window: Column) -> Column:
        return F.least(window.least, window.clumping)

    def least_clumping(symbols: Column) -> Column:
        def slide(window: Column, move: Column) -> Column:
            noted = state(window.counts, window.clumping, least_so_far(window))
            return let(
                counted(noted, move.leaves, -1),
                lambda rest: counted(rest, move.enters, 1),
            )

        empty = state(array_repeat(lit(0), len(alphabet)), weight[0], weight[width])
        first = aggregate(
            F.slice(symbols, 1, width), empty, lambda to, new: counted(to, new, 1)
        )
        moves = transform(
            F.slice(symbols, width + 1, size(symbols)),
            lambda symbol, at: struct(
                symbol.alias("enters"), symbols[at].alias("leaves")
            ),
        )
        return aggregate(moves, first, slide, least_so_far)

    symbols = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character)
    )
    return math.log2(width) - let(symbols, least_clumping) * (
        _ENTROPY_RESOLUTION / width
    )


def _find_pattern_spans(text: Column, form: SecretPattern) -> Column:
    def long_enough(value: Column) -> Column:
        return (
            length(regexp_extract(value, form.pattern, form.group)) >= form.min_length
        )

    return _find_spans(text, form.kind, form.pattern, long_enough)


def _find_high_entropy_spans(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def looks_secret(run: Column) -> Column:
        allowed = lit(False)
        for pattern in allow_list:
            allowed |= run.rlike(pattern)
        return ~allowed & (max_window_entropy(run, characters) >= characters.min_bits)

    runs = f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
    return _find_spans(text, characters.kind, runs, looks_secret)


def _find_spans(
    text: Column, kind: str, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    def span(match: Column) -> Column:
        start = match.start.alias("start")
        end = match.end.alias("end")
        return struct(lit(kind).alias("kind"), start, end)

    return transform(
        F.filter(find_matches(text, pattern), lambda match: accept(match.value)), span
    )
