"""Tests for license detection. All files are synthetic except the license texts shipped with the OS and Spark."""

import math
import random
from collections import Counter
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

from smeltwork.llm.license_templates import PROPRIETARY, TEMPLATES
from smeltwork.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text
from tests.support import rows

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
OF_SYSTEM = Path("/usr/share/common-licenses")
OF_SPARK = Path(pyspark.__file__).with_name("licenses")
REFERENCE_LICENSE_FILES = {
    OF_SYSTEM / "Apache-2.0": "Apache-2.0",
    OF_SYSTEM / "BSD": "BSD-3-Clause",
    OF_SYSTEM / "CC0-1.0": "CC0-1.0",
    OF_SYSTEM / "GPL-2": "GPL-2.0",
    OF_SYSTEM / "GPL-3": "GPL-3.0",
    OF_SYSTEM / "LGPL-2.1": "LGPL-2.1",
    OF_SYSTEM / "LGPL-3": "LGPL-3.0",
    OF_SYSTEM / "MPL-2.0": "MPL-2.0",
    OF_SPARK / "LICENSE-CC0.txt": "CC0-1.0",
    OF_SPARK / "LICENSE-bootstrap.txt": "MIT",
    OF_SPARK / "LICENSE-d3.min.js.txt": "ISC",
    OF_SPARK / "LICENSE-jquery.txt": "MIT",
    OF_SPARK / "LICENSE-py4j.txt": "BSD-3-Clause",
}


def header(text, comment_prefix):
    """Format `text` as a comment block with eight words per line."""
    words = text.split()
    return "".join(
        f"{comment_prefix} {' '.join(words[start : start + 8])}\n"
        for start in range(0, len(words), 8)
    )


def test_detects_headers_and_notices_anywhere_in_file(spark):
    filler = generate_text(random.Random(0), 50_000)
    expected = {
        header(f"Copyright 2020 Ann Lee. {text}", "#") + "import os": name
        for name, text in LONGEST_TEMPLATES.items()
        if name != PROPRIETARY
    }
    expected |= {
        f"/* All rights reserved.\n{header(LONGEST_TEMPLATES['BSD-3-Clause'], ' *')}*/ int x;": "BSD-3-Clause",
        f"{filler}\nReleased under the MIT Licence.": "MIT",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": PROPRIETARY,
        "She lost her driving license on the way to the harbour.": None,
        "# nothing\n" * 50_000 + "# permission": None,
        filler: None,
    }
    files = documents(
        spark,
        [(n, "r", f"f{n}", text) for n, text in enumerate(expected)],
        FILES_SCHEMA,
    )
    assert rows(scan_licenses(files), "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_cosine_scores_match_dense_tfidf_reference(spark):
    templates = [("A", "license to copy and copy again"), ("B", "no license to sell")]
    notices = ["a license to copy", "license to sell, no less", "license"]
    tokenized = [
        text.replace(",", "").split() for text in (*notices, *dict(templates).values())
    ]
    term_freqs = [
        Counter(words + list(zip(words, words[1:], strict=False)))
        for words in tokenized
    ]
    doc_freqs = {
        term: max(1, sum(term in template for template in term_freqs[3:]))
        for tf in term_freqs
        for term in tf
    }
    vectors = [
        [
            (1 + math.log(tf[term])) * math.log(3 / n) if tf[term] else 0
            for term, n in doc_freqs.items()
        ]
        for tf in term_freqs
    ]

    def cosine(a, b):
        return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)

    files = documents(
        spark, [(n, "r", "f", text) for n, text in enumerate(notices)], FILES_SCHEMA
    )
    scores = [
        score
        for _, score in rows(
            scan_licenses(files, templates, min_cosine=0), "doc_id", "cosine"
        )
    ]
    assert scores == pytest.approx(
        [
            max(cosine(notice, template) for template in vectors[3:])
            for notice in vectors[:3]
        ],
        abs=1e-8,
    )


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    mit = LONGEST_TEMPLATES["MIT"]
    apache = LONGEST_TEMPLATES["Apache-2.0"]
    isc = LONGEST_TEMPLATES["ISC"]
    cases = [
        ((1, "a", "LICENSE", mit), ("MIT", "own", "LICENSE")),
        ((2, "a", "src/deep/main.py", "pass"), ("MIT", "inherited", "LICENSE")),
        (
            (3, "a", "vendor/COPYING.txt", apache),
            ("Apache-2.0", "own", "vendor/COPYING.txt"),
        ),
        (
            (4, "a", "./vendor//x/y.c", ""),
            ("Apache-2.0", "inherited", "vendor/COPYING.txt"),
        ),
        ((5, "a", "vendor2/y.c", None), ("MIT", "inherited", "LICENSE")),
        (
            (6, "a", "vendor/x/license.py", header(isc, "#")),
            ("ISC", "own", "vendor/x/license.py"),
        ),
        ((7, "a", "src/LICENSE", "ask us"), ("MIT", "inherited", "LICENSE")),
        ((8, "a", None, None), ("MIT", "inherited", "LICENSE")),
        ((8, "a", None, None), ("MIT", "inherited", "LICENSE")),
        ((9, "b", "src/main.py", "pass"), (None, None, None)),
        ((10, None, "LICENSE-ISC.md", isc), ("ISC", "own", "LICENSE-ISC.md")),
        ((None, None, "x/y", "pass"), ("ISC", "inherited", "LICENSE-ISC.md")),
    ]
    files = documents(spark, [file for file, _ in cases], FILES_SCHEMA).withColumns(
        {"license": F.lit(1), "folder": F.lit(1)}
    )
    actual = rows(scan_licenses(files), "doc_id", "license", "origin", "license_path")
    assert Counter(actual) == Counter((file[0], *expected) for file, expected in cases)


def test_verbatim_license_files_are_detected_and_inherited(spark):
    cases = [
        (file.read_text(encoding="utf-8"), name)
        for file, name in REFERENCE_LICENSE_FILES.items()
        if file.exists()
    ]
    if not cases:
        pytest.skip("no licence texts are installed")
    records = [
        (n, str(n), *file)
        for n, (text, _) in enumerate(cases)
        for file in [("LICENSE", text), ("a/b.c", "")]
    ]
    result_df = scan_licenses(documents(spark, records, FILES_SCHEMA))
    assert rows(result_df, "doc_id", "license") == [
        (n, cases[n][1]) for n, *_ in records
    ]
    assert result_df.filter("cosine < 0.8").isEmpty()


def test_detection_is_unaffected_by_copies_with_other_copyright_holders(spark):
    rng = random.Random(0)
    names = ["MIT", "BSD-3-Clause"] * 100 + ["MIT"] * 9_900
    texts = [
        f"Copyright (c) {1990 + n % 35} {generate_text(rng, 3)}\nAll rights reserved.\n\n{LONGEST_TEMPLATES[name]}"
        for n, name in enumerate(names)
    ]
    files = documents(
        spark,
        [(n, str(n), "LICENSE", text) for n, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    baseline_scores = dict(
        rows(scan_licenses(files.filter("doc_id < 2")), "license", "cosine")
    )
    assert rows(scan_licenses(files), "doc_id", "license", "cosine") == [
        (n, name, baseline_scores[name]) for n, name in enumerate(names)
    ]


def test_detects_license_terms_on_copyright_line(spark):
    expected = {
        "Copyright (c) 2019-2021 Ann B. Lee <ann@example.org>. Released under the MIT License.": "MIT",
        "/* © 2020 Ann Lee, Bo Chen and contributors | MIT License */": "MIT",
        "Copyright 2020 Ann Lee, licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Copyright (C) 2020 Harbour Lantern Works, Inc. All rights reserved.": PROPRIETARY,
        "Copyright 2020 Ann Lee All Rights Reserved": PROPRIETARY,
        "Copyright 2020 MIT": None,
        "Copyright 2020 " + "Ann Lee, " * 50_000: None,
    }
    files = documents(
        spark,
        [(n, "r", f"f{n}", text) for n, text in enumerate(expected)],
        FILES_SCHEMA,
    )
    assert rows(scan_licenses(files), "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_empty_input(spark):
    assert rows(scan_licenses(documents(spark, [], FILES_SCHEMA))) == []
