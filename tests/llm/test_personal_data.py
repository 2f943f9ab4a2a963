"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

from marketloom.llm import queries
from marketloom.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_strings,
    read_stored_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def collect_spans(spark, rows, learned, **options):
    results = find_personal_data(create_documents_df(spark, rows), **options).collect()
    return [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.learned == learned))
        for row in results
    ]


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        *"@.+- _(1a😀",
        "a@b.c",
        "10.0",
        ".255",
        ".256",
        ".0007",
        "4111 1111 1111 1111",
        "+1 (202) 555",
        "0000",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            random_strings(2_000, fragments, 14)
            + ["a@b.c_d@e.f", "1.2.3.99999999999999999999"]
        )
    )
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        REFERENCE_RULES
    )
    assert to_multiset(
        collect_spans(spark, rows, learned=False, iterations=1)
    ) == to_multiset(expected)


def test_texts_with_long_runs_or_many_matches_are_fully_scanned(spark):
    long_texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a." * 100_000,
        "x@" + "y." * 100_000,
        "+1" + "(" * 100_000,
    ]
    long_texts.append("q@r.st " * 20_000)
    spans_by_id = dict(
        collect_spans(
            spark,
            [
                (doc_id, f"{text} last@example.org")
                for doc_id, text in enumerate(long_texts)
            ],
            False,
        )
    )
    for doc_id, text in enumerate(long_texts):
        assert ("email", len(text) + 1, len(text) + 17) in spans_by_id[doc_id]
    assert len(spans_by_id[5]) == 20_001


def test_bootstrapping_learns_new_values_and_contexts_from_trusted_contexts(spark):
    texts = [f"Please ring: +1 202 555 01{i:02}" for i in range(90)]
    texts += [
        f"{context} 555-01{i:02}"
        for i in range(20)
        for context in ("please ring", "Desk line")
    ]
    texts += [f"order number 2024-00{i:02}" for i in range(30)] + [
        "order number +1 202 555 0100"
    ] * 200
    rows = [(None, text) for text in texts]
    rows += [
        (1, "please ring 555-0101"),
        (2, "desk line x-7788"),
        (3, "please ring me"),
    ]
    single_pass, multi_pass = (
        [
            row
            for row in collect_spans(spark, rows, True, iterations=iterations)
            if row[1]
        ]
        for iterations in (1, 3)
    )
    assert {row for row in single_pass if row[0]} == {(1, (("phone", 12, 20),))}
    assert {row for row in multi_pass if row[0]} == {
        (1, (("phone", 12, 20),)),
        (2, (("phone", 10, 16),)),
    }
    assert len(multi_pass) == 42


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(spark, [], learned=False) == []


def test_query_reports_seed_span_counts_and_hashes(spark, small_data):
    def build_report_row(doc_id, spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        build_report_row(doc_id, reference_spans(text))
        for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text")
    ]
    assert to_multiset(queries.personal_data_report(spark, small_data)) == to_multiset(
        expected
    )
