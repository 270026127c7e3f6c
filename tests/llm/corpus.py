"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns or are tricky to quote.
CONFLICTING_COLUMNS = (
    *(
        "locator",
        "document",
        "kept",
        "quality",
        "fingerprint",
        "digest",
        "secrets",
        "n_words",
    ),
    *("length", "key", "uses", "_key", "_salt", "_metadata", "a.b", "Log_Ratio"),
)

_SYLLABLES = "ta re mi so lu ne ka vo ri é ñu da po el an".split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(10, 3010)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_prose(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=num_words)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).strip()


def make_corrupted_text(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of four ways."""
    words = split_words(make_prose(seed))
    return [
        " ".join(word + "#$%"[len(word) % 3] * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def documents(spark, rows, *, clashing: bool = False):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (None, make_prose(900), "b"),
    (None, None, None),
    (4, make_prose(901), "b"),
    (4, make_prose(901), "b"),
    (5, "One", "a"),
    (5, "ÉCOLE İ Straße 𝔘 a b\x1cc\x85d\x00", "a"),
    (-6, make_prose(902, 30_000), None),
    (7, "x" * 50_000, "b"),
]
