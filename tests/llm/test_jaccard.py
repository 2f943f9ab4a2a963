"""Tests for the Jaccard similarity join against a brute-force reference, using synthetic near-duplicates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import jaccard, queries
from marketloom.llm.documents import select_id_and_text
from marketloom.llm.jaccard import drop_near_duplicates, find_near_duplicates
from marketloom.llm.shingles import (
    TEXT_BYTES_PER_BLOCK,
    _sort_with_indices,
    build_ordered_sets,
    build_shingle_sets,
)
from marketloom.llm.signatures import compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    read_stored_rows,
)


def brute_force_components(rows, width, percent):
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, n_links)`` for each row."""
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = [{row_idx} for row_idx in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            if (100 + percent) * len(left & right) >= percent * (
                len(left) + len(right)
            ):
                link_counts[i], link_counts[j], merged = (
                    link_counts[i] + 1,
                    link_counts[j] + 1,
                    components[i] | components[j],
                )
                for row_idx in merged:
                    components[row_idx] = merged
    component_ids = [
        min(
            (rows[row_idx][0] for row_idx in component if rows[row_idx][0] is not None),
            default=None,
        )
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def generate_near_duplicates(seed):
    """Generate small-vocabulary texts: clusters of light or heavy edits to a base text, and chains of cumulative edits."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 17, 33, 66, 130):
        for max_edits, is_cumulative in ((1, False), (4, False), (1, True)):
            words = [f"w{rng.randrange(40)}" for _ in range(length)]
            for _ in range(24):
                edited_words = list(words)
                for _ in range(rng.randint(0, max_edits)):
                    position = rng.randint(0, len(edited_words))
                    edited_words[position : position + rng.randint(0, 1)] = [
                        f"W{rng.randrange(40)}"
                    ] * rng.randint(0, 1)
                texts.append(rng.choice([" ", "\n", " \t"]).join(edited_words))
                words = edited_words if is_cumulative else words
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize("width", [1, 3])
def test_shingle_hashes_match_iff_words_match(width):
    rng = random.Random(width)
    vocabulary = [
        "a" * length + suffix
        for length in range(19)
        for suffix in ("", "b", "B", "\0", "\x08", "\x0e", "é", "\xa0")
    ]
    texts = [
        rng.choice(" \t\n\v\f\r").join(rng.choices(vocabulary, k=rng.randrange(9)))
        for _ in range(8_000)
    ]
    expected_postings, actual_postings = {}, {}
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    for doc_idx, text in enumerate(texts):
        words = text.encode().lower().split()
        for start in range(max(len(words) - width + 1, bool(words))):
            expected_postings.setdefault(
                tuple(words[start : start + width]), set()
            ).add(doc_idx)
        for member in shingle_sets.members[
            shingle_sets.offsets[doc_idx] : shingle_sets.offsets[doc_idx + 1]
        ]:
            actual_postings.setdefault(member, []).append(doc_idx)
    assert sorted(actual_postings.values()) == sorted(
        map(sorted, expected_postings.values())
    )
    assert (shingle_sets.hashes[1:] > shingle_sets.hashes[:-1]).all()
    assert build_shingle_sets(pa.array(["", ""]), width).offsets.tolist() == [0, 0, 0]


def test_sorts_hashes_differing_only_in_low_bits():
    hashes, order = _sort_with_indices(np.array([3, 2**63, 1, 3, 0], np.uint64))
    assert (hashes.tolist(), order.tolist()) == ([0, 1, 3, 3, 2**63], [4, 2, 0, 3, 1])


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_signature_indexed_by_smaller_set(percent):
    rng = random.Random(percent)
    for _ in range(1_500):
        union_size = rng.choice([1, 2, 4, 9, 17, 35, 70, 140, 270])
        tokens = [rng.getrandbits(63) - 2**62 for _ in range(union_size)]
        n_differing = union_size * (100 - percent) // 100
        split_idx = rng.randint(0, n_differing)
        # Worst case for prefix filtering: the differing tokens are the rarest.
        levels = dict(
            zip(
                tokens,
                sorted(rng.choices(rng.sample([1, 4, 5, 8, 11, 20], 2), k=union_size)),
            )
        )
        levels.update(
            dict.fromkeys(
                rng.sample(tokens[:n_differing], rng.randint(0, n_differing)), 0
            )
        )
        results = []
        for members in sorted(
            [tokens[split_idx:], tokens[:split_idx] + tokens[n_differing:]], key=len
        ):
            shared_tokens = sorted(
                (token for token in members if levels[token]), key=levels.get
            )
            results.append(
                compute_signatures(
                    len(members),
                    shared_tokens,
                    [levels[token] for token in shared_tokens],
                    percent,
                )
            )
        (smaller_signatures, n_indexed), (larger_signatures, _) = results
        assert set(smaller_signatures[:n_indexed]) & set(larger_signatures)


def test_frequent_tokens_match_only_in_combinations_with_linear_signature_count():
    left_tokens = [0, *range(1, 200)]
    right_tokens = [0, *range(1_000_000, 1_000_199)]
    for level, should_match in ((1, True), (6, False), (12, False)):
        left, right = (
            set(compute_signatures(200, tokens, [level] * 200, 80)[0])
            for tokens in (left_tokens, right_tokens)
        )
        assert bool(left & right) == should_match
    tokens = [random.Random(seed).getrandbits(62) for seed in range(20_000)]
    assert len(
        compute_signatures(len(tokens), tokens, [12] * len(tokens), 80)[0]
    ) < 5 * len(tokens)


@pytest.mark.parametrize(
    ("width", "percent", "cell_weight"),
    [(3, 90, 500_000), (5, 80, 2_000), (1, 60, 20_000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, cell_weight
):
    rows = (
        EDGE_CASE_ROWS
        + generate_near_duplicates(width)
        + [(None, EDGE_CASE_ROWS[-1][1] + " end"), (50, "A TEXT without an id")]
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), width, percent, cell_weight
    )
    assert to_multiset(result_df.drop("kept", "text_sha256")) == to_multiset(
        brute_force_components(rows, width, percent)
    )


def test_multi_hop_and_direct_counting_produce_same_ordered_sets(spark):
    texts_df = select_id_and_text(
        create_documents_df(spark, EDGE_CASE_ROWS + generate_near_duplicates(0))
    ).selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    direct, *multi_hop = (
        to_multiset(
            build_ordered_sets(texts_df, 20 * TEXT_BYTES_PER_BLOCK, 3, 80, fan_out)
        )
        for fan_out in (100, 5, 3)
    )
    assert multi_hop == [direct, direct]


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(spark):
    template = " ".join(f"word{i}" for i in range(40))
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{template} ' || id AS text"
    )
    assert to_multiset(
        find_near_duplicates(docs_df).groupBy("component_id", "n_links").count()
    ) == to_multiset([(0, 29_999, 30_000)])


def test_loosely_similar_cluster_is_verified_in_few_tiles(spark, monkeypatch):
    rng = random.Random(0)
    template = [f"word{i}" for i in range(100)]
    rows = []
    for doc_id in range(900):
        edits = {
            rng.randrange(100): rng.choice(["the", "of", "and"])
            for _ in range(rng.randint(0, 5))
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    edits.get(position, word) for position, word in enumerate(template)
                ),
            )
        )
    tile_row_count = spark.sparkContext.accumulator(0)
    original_verify = jaccard._verify_tile

    def count_and_verify(tile, percent):
        tile_row_count.add(len(tile))
        return original_verify(tile, percent)

    monkeypatch.setattr(jaccard, "_verify_tile", count_and_verify)
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert to_multiset(result_df.drop("kept", "text_sha256")) == to_multiset(
        brute_force_components(rows, 5, 80)
    )
    assert 0 < tile_row_count.value < 3 * len(rows)


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = create_documents_df(
        spark,
        EDGE_CASE_ROWS
        + [(9, EDGE_CASE_ROWS[-1][1] + " end"), (10, EDGE_CASE_ROWS[3][1].upper())],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        row[:1] for row in set(EDGE_CASE_ROWS)
    )


def test_query_matches_brute_force(spark, small_data):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    assert to_multiset(queries.near_copies(spark, small_data)) == to_multiset(
        brute_force_components(rows, 3, 90)
    )
