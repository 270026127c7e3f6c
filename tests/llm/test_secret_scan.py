"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starlift.llm import jobs
from starlift.llm.secret_scan import CHARACTER_CLASSES, find_secrets, max_window_entropy
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support.compare import assert_same_rows, collect_rows

HEX, BASE32, BASE64 = CHARACTER_CLASSES[:3]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""


def generate_fake_key(char_class, length, seed=0):
    return "".join(random.Random(seed).choices(char_class.alphabet, k=length))


def reference_secret_scan(doc_id, text, *_):
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in rules}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


def extract_secrets(spark, texts, **options):
    rows = collect_rows(
        find_secrets(documents(spark, enumerate(texts), clashing=True), **options)
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in sorted(rows, key=lambda row: row["doc_id"])
    ]


def test_known_pattern_spans_match_reference_scan(spark, tmp_path):
    texts = [
        '𝔘é API_Key\' :  "abcdef" and token=short',
        "token=token = abcdefgh",
        "ſecret=abcdefgh toKen=abcdefgh",
        "AKIA" + "Z" * 15 + " xAKIAAKIA" + "Z" * 12,
        "a" * 23 + " " + "0f" * 12 + "apikey=" + "ab" * 20,
        "passwd:abcdef " * 3000,
        make_prose(1, 20_000) + " secret = at-the-very-end",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.secret_spans(spark, str(tmp_path)),
        [reference_secret_scan(*row) for row in rows],
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    window_size = characters.window
    zero_entropy_text = characters.alphabet[0] * window_size
    texts = [
        zero_entropy_text,
        *(
            generate_fake_key(characters, window_size + 7 * seed, seed)
            for seed in range(12)
        ),
    ]

    def compute_entropy(window):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    max_entropy_col = max_window_entropy(col("text"), characters)
    entropy_df = documents(spark, enumerate(texts)).select("text", max_entropy_col)
    expected = {
        text: max(
            compute_entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    }
    assert dict(entropy_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_detects_random_keys_without_keyword(spark):
    keys = [
        (char_class, generate_fake_key(char_class, 40, seed))
        for char_class in CHARACTER_CLASSES
        for seed in range(30)
    ]
    keys.append((BASE64, "a" * 500 + generate_fake_key(BASE64, 32) + "a" * 500))
    findings = extract_secrets(spark, [f"Señor, use {key}." for _, key in keys])
    assert all(
        (char_class.kind, key) in spans
        for (char_class, key), spans in zip(keys, findings)
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_keys_with_or_without_digits(spark, letters):
    rng = random.Random(0)
    alphanumeric_keys = [
        "".join(rng.choices(letters + string.digits, k=20)) for _ in range(200)
    ]
    alphabetic_keys = ["".join(rng.choices(letters, k=40)) for _ in range(30)]
    identifiers = ["internationalization", "MAXIMUM_BACKOFF_JITTER_SECONDS"]
    findings = extract_secrets(spark, alphanumeric_keys + alphabetic_keys + identifiers)
    assert sum(map(bool, findings[:200])) >= 185
    assert all(findings[200:230])
    assert not any(findings[230:])


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    false_positives = [
        "31415926535897932384626",
        "getQuickBrownFoxJumpsOverLazyDog",
        "usr/share/doc/libjpeg-turbo8/copyright",
        "sha256-" + generate_fake_key(BASE64, 43),
        generate_fake_key(BASE64, 30) + "EXAMPLEKEY",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    assert all(extract_secrets(spark, false_positives, allow_list=()))
    assert not any(
        extract_secrets(spark, [*false_positives, make_prose(3, 2000), None, ""])
    )
    assert extract_secrets(spark, ["token=changeme"]) == [
        [("assign", "token=changeme")]
    ]


def test_empty_input_returns_no_findings(spark):
    assert extract_secrets(spark, []) == []
