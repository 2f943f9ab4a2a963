"""Tests for license scanning on a synthetic source tree, and for cosine similarity against a TF-IDF reference."""

import math
from collections import Counter

import pytest

from marketloom.llm.license_templates import (
    LICENSE_GRANTS,
    ALL_RIGHTS_RESERVED,
    LICENSE_TEMPLATES,
    UNKNOWN_LICENSE,
)
from marketloom.llm.licenses import find_closest_templates, scan_licenses
from tests.frames import create_df
from tests.llm.corpus import to_multiset, random_strings, with_conflicting_columns

FILE_SCHEMA = "doc_id bigint, path string, text string"


def test_files_declare_or_inherit_license(spark):
    notice = f"Copyright Example. All rights reserved.\n\n{LICENSE_GRANTS['GPL-2.0']}"
    header = "".join(f"# {line}\n" for line in notice.split("\n"))
    source_tree = [
        (
            "LICENSE",
            f"Copyright (c) Example\n\n{LICENSE_GRANTS['MIT']}",
            "MIT",
            "LICENSE",
        ),
        ("main.py", "print('the license server is down')", "MIT", "LICENSE"),
        ("a/b/c/deep.py", None, "MIT", "LICENSE"),
        ("a/b/c/deep.py", None, "MIT", "LICENSE"),
        ("a/own.py", f"{header}import os", "GPL-2.0", "a/own.py"),
        ("a/license.py", "", "MIT", "LICENSE"),
        (
            "a/long.txt",
            "prose. " * 100_000 + "Licenced under CC BY-NC 4.0. More.",
            "CC-BY-NC-4.0",
            "a/long.txt",
        ),
        (
            "lib/COPYING.txt",
            f"All rights reserved.\n{LICENSE_GRANTS['BSD-3-Clause']}",
            "BSD-3-Clause",
            "lib/COPYING.txt",
        ),
        ("lib/x/y.c", "int y;", "BSD-3-Clause", "lib/COPYING.txt"),
        ("library/y.c", "int y;", "MIT", "LICENSE"),
        ("lib/odd/LICENCE", "Ask us first.", UNKNOWN_LICENSE, "lib/odd/LICENCE"),
        ("lib/odd/z.c", "int z;", UNKNOWN_LICENSE, "lib/odd/LICENCE"),
        (
            "two/LICENSE-A",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            "two/LICENSE-A",
        ),
        ("two/LICENSE-B", "// SPDX-License-Identifier: ISC", "ISC", "two/LICENSE-B"),
        ("two/w.c", "int w;", "ISC", "two/LICENSE-B"),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, None),
        (None, "no notice", None, None),
    ]
    files_df = with_conflicting_columns(
        create_df(
            spark, FILE_SCHEMA, [(None, path, text) for path, text, _, _ in source_tree]
        )
    )
    assert to_multiset(
        scan_licenses(files_df).select("path", "license", "stated_in", "inherited")
    ) == to_multiset(
        (path, license_id, license_path, license_path != path)
        for path, _, license_id, license_path in source_tree
    )


def test_each_template_matches_its_own_license(spark):
    template_rows = [
        (None, f"{license_id}/file", text)
        for license_id, text in LICENSE_TEMPLATES
        if len(text.split()) > 2
    ]
    results = scan_licenses(create_df(spark, FILE_SCHEMA, template_rows)).collect()
    assert [
        row for row in results if row.path != f"{row.license}/file" or row.cosine != 1
    ] == []


def test_cosine_similarity_matches_reference(spark):
    templates = [("x", "a b b c"), ("x", "a d"), ("y", "a c e e e"), ("z", "f")]

    def compute_tfidf(text):
        licenses_by_term = {
            term: {license_id for license_id, template in templates if term in template}
            for term in text.split()
        }
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(counts[term]))
            * (1 + math.log(4 / (1 + len(licenses_by_term[term]))))
            for term in counts
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tfidf(right)[term]
            for term, weight in compute_tfidf(left).items()
        )

    passages = list(
        enumerate(" ".join(f"a{text}") for text in random_strings(50, "abcdefgh", 8))
    )
    matches_df = find_closest_templates(
        create_df(spark, "digest bigint, passage string", passages), templates
    )
    expected = {
        digest: max(cosine_similarity(text, template) for _, template in templates)
        for digest, text in passages
    }
    assert dict(matches_df.select("digest", "cosine").collect()) == pytest.approx(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).isEmpty()
