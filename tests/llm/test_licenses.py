import math
import re
from collections import Counter

import pytest

from starlift.llm.license_templates import PROPRIETARY, TEMPLATES
from starlift.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.corpus import make_prose
from tests.support.compare import collect_rows

FILES_SCHEMA = "doc_id long, repo string, path string, text string"

# The copyright holders and programs in these notices are fictional.
MIT = (
    "Copyright 2020 Ann Example. All rights reserved.\n\n"
    + dict(reversed(TEMPLATES))["MIT"]
)
APACHE = "Apache License\nVersion 2.0"
LONG_ARTICLE = make_prose(1, 20_000) + ". Licensed under CC BY-NC 4.0."
GPL_HEADER = """/* Frobnicate, copyright 2001 Example Ltd.
 *
 * This library is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""

# Input (repo, path, text), followed by the expected (license, origin, license_path).
LICENSE_INHERITANCE_CASES = [
    ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
    ("r", "a.py", None, "MIT", "inherited", "LICENSE"),
    ("r", "./src//deep/er/b.py", "", "MIT", "inherited", "LICENSE"),
    ("r", "src/license.py", "A driving license.", "MIT", "inherited", "LICENSE"),
    ("r", "src/c.c", GPL_HEADER, "GPL-2.0", "header", "src/c.c"),
    ("r", "lib/COPYING.txt", APACHE, "Apache-2.0", "license_file", "lib/COPYING.txt"),
    ("r", "lib/x/d.py", "pass", "Apache-2.0", "inherited", "lib/COPYING.txt"),
    ("r", "library/e.py", "pass", "MIT", "inherited", "LICENSE"),
    ("r", "odd/LICENCE", "Ask me first.", UNRECOGNIZED, "license_file", "odd/LICENCE"),
    ("r", "odd/f.py", "pass", UNRECOGNIZED, "inherited", "odd/LICENCE"),
    ("r", "g.md", LONG_ARTICLE, "CC-BY-NC-4.0", "header", "g.md"),
    ("r", None, "pass", None, None, None),
    ("s", "a.py", "Licensed under the Frobnicate License.", None, None, None),
    ("s", "b.py", "# SPDX-License-Identifier: GPL-3.0", "GPL-3.0", "header", "b.py"),
    (None, "LICENSE", "All rights reserved.", PROPRIETARY, "license_file", "LICENSE"),
    (None, "", None, PROPRIETARY, "inherited", "LICENSE"),
]


def reference_cosine_similarity(text, template):
    def count_terms(doc):
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", doc.lower()))

    num_licenses = len(dict(TEMPLATES))
    license_terms = {
        (spdx, term) for spdx, body in TEMPLATES for term in count_terms(body)
    }
    doc_freq = Counter(term for _, term in license_terms)
    text_tfidf, template_tfidf = (
        {
            term: (1 + math.log(count))
            * (1 + math.log((1 + num_licenses) / (1 + doc_freq[term])))
            for term, count in count_terms(doc).items()
        }
        for doc in (text, template)
    )
    dot_product = sum(
        weight * template_tfidf.get(term, 0) for term, weight in text_tfidf.items()
    )
    return (
        dot_product
        / math.hypot(*text_tfidf.values())
        / math.hypot(*template_tfidf.values())
    )


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, no_broadcast):
    rows = [
        (i or None, *test_case[:3])
        for i, test_case in enumerate(LICENSE_INHERITANCE_CASES)
    ]
    files = spark.createDataFrame(rows + rows[:5], FILES_SCHEMA)
    files = files.selectExpr("*", "1 AS license", "2 AS folder", "3 AS own")
    results = collect_rows(scan_licenses(files))
    assert len(results) == len(LICENSE_INHERITANCE_CASES) + 5
    for row in results:
        assert (
            row["license"],
            row["origin"],
            row["license_path"],
        ) == LICENSE_INHERITANCE_CASES[row["doc_id"] or 0][3:]


def test_detects_license_notice_within_surrounding_text(spark):
    # Synthetic headers modeled on common real-world ones.
    suffix = "license found in the\n * LICENSE file in the root directory of this source tree."
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0",
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": "Apache-2.0",
        f"This source code is licensed under the MIT {suffix}": "MIT",
        "Harbour photos taken at dawn, licensed under\n# CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        f"This source code is licensed under the {suffix}": None,
        "Our lawyers debated whether the MIT license suits hardware designs": None,
        "Frobnicate is licensed under the Eclipse Public License, Version 2.0": None,
        "// SPDX-License-Identifier: MIT-Modern-Variant": None,
    }
    files = spark.createDataFrame(
        [(i, "r", "a", text) for i, text in enumerate(expected)], FILES_SCHEMA
    )
    actual = {
        row["doc_id"]: row["license"] for row in collect_rows(scan_licenses(files))
    }
    assert actual == dict(enumerate(expected.values()))


def test_reports_max_cosine_similarity_across_templates(spark):
    texts = [
        "This code is released under the terms of the MIT license",
        "the GNU Affero General Public License version 3 applies",
        "Licensed under the Mozilla Public License 2.0",
    ]
    files = spark.createDataFrame(
        [(i, "r", "a", text) for i, text in enumerate(texts)], FILES_SCHEMA
    )
    for row in collect_rows(scan_licenses(files, min_similarity=0.5)):
        best_match = max(
            (reference_cosine_similarity(texts[row["doc_id"]], body), spdx)
            for spdx, body in TEMPLATES
        )
        assert (row["similarity"], row["license"]) == (
            pytest.approx(best_match[0]),
            best_match[1],
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
