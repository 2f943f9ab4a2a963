"""Tests for exact deduplication against reference SQL and on edge-case rows."""

import pytest

from marketloom.llm import queries
from marketloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
    build_root_run,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_documents_df


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.exact_copies(spark, small_data), queries.exact_copies, small_data
    )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_in_edge_case_rows(spark, keep, pick):
    rows = EDGE_CASE_ROWS + [
        (20, "ÉA"),
        (21, "Éa"),
        (22, "éa"),
        (-(2**63), "ABC"),
        (2**63 - 1, "abc"),
        (23, "abc "),
    ]
    normalized_rows = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected = []
    for doc_id, text in normalized_rows:
        group = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        canonical_id = pick(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append((doc_id, canonical_id, len(group), doc_id == canonical_id))
    assert to_multiset(
        find_exact_duplicates(
            create_documents_df(spark, rows), True, keep, fan_in=2
        ).drop("text_sha256")
    ) == to_multiset(expected)


def test_merge_tree_separates_digest_collisions_at_every_level(spark):
    fingerprints_df = spark.range(0, 900, 1, 9).selectExpr(
        "id AS doc_id", "0L AS digest", "id % 3 AS proof"
    )
    merged_df = merge_runs(fingerprints_df, "smallest", fan_in=2)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(merged_df) == to_multiset(
        (0, proof, proof, 300) for proof in range(3)
    )
    leaf_shuffles, merge_levels = 2, 4
    assert plan.count("Exchange hashpartitioning") == leaf_shuffles + merge_levels


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (10, 3)])
def test_root_run_is_sorted_with_bounded_segments_under_skew(spark, partitions, fan_in):
    skewed_df = spark.range(0, 9_000, 1, partitions).selectExpr(
        "id AS rank", "IF(id % 3 = 0, 0, id % 3000) AS proof"
    )
    segments = sorted(
        build_root_run(
            skewed_df.selectExpr("*", "xxhash64(proof) AS digest"), fan_in, 100
        ).collect()
    )
    entries = [entry for segment in segments for entry in segment.entries]
    assert entries == sorted(entries)
    assert max(len(segment.entries) for segment in segments) <= 100
    expected = [
        (0, 0, 3_000),
        *((proof, proof, 3) for proof in range(3_000) if proof % 3),
    ]
    assert sorted(entry[1:] for entry in entries) == expected


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
