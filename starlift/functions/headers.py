"""Convert free-form file headers to safe column names."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable


def suffix_duplicate_names(header: Iterable[str]) -> list[str]:
    """Append the suffix `.n` to the nth exact duplicate of a name."""
    counts: Counter[str] = Counter()
    names = []
    for name in header:
        names.append(f"{name}.{counts[name]}" if counts[name] else name)
        counts[name] += 1
    return names


def sanitize_column_names(header: Iterable[str]) -> list[str]:
    """Convert names to ASCII snake_case: `Año de Venta` becomes `ano_de_venta`.

    A name with no letters or digits falls back to a positional name such as `columna_3`. Different
    spellings may normalize to the same name.
    """
    return [
        _to_snake_case(name) or f"columna_{position}"
        for position, name in enumerate(suffix_duplicate_names(header))
    ]


def _to_snake_case(name: str) -> str:
    ascii_name = "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", name))
    ).lower()
    words = (
        "".join(filter(str.isalnum, word)) for word in re.split(r"[\s._-]", ascii_name)
    )
    return "_".join(filter(None, words))
