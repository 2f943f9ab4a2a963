"""Tests for contamination detection against brute-force edit distance. Items and corrupted copies are synthetic."""

import pickle
import random
import re

import numpy as np
import pytest

from marketloom.llm import qgram_search, queries
from marketloom.llm.decontamination import (
    INDEX_BLOCK_CHARS,
    drop_contaminated_docs,
    detect_contamination,
)
from marketloom.llm.qgram_search import MatchRule, PassageIndex
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_strings,
    read_stored_rows,
    with_conflicting_columns,
)

QUESTION = "Which of the following rivers flows through the largest number of capital cities, and where does it rise?"
RIDDLE = "What has keys but cannot open a single lock?"


def reduced(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (text_chars != passage_char), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def corrupt_text(text, rng):
    for _ in range(rng.randint(0, 9)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "bb"])
            + text[position + rng.randint(0, 2) :]
        )
    return text


@pytest.mark.parametrize(
    ("error_percent", "hits_at_once"), [(0, 10**6), (8, 10**6), (15, 50), (25, 2_000)]
)
def test_qgram_search_matches_brute_force(monkeypatch, error_percent, hits_at_once):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(error_percent)
    rule = MatchRule(40, 15, 12, error_percent)
    items = random_strings(9, "abcdÉ .", 80, seed=1) + ["a" * 50, ""]
    fillers = random_strings(60, "abcd ", 30) + [""] * 30
    texts = [
        rng.choice(fillers) + corrupt_text(item, rng) + rng.choice(fillers)
        for item in items * 4
    ]
    texts += ["a" * 20, "a" * 20, "", "a" * 300]
    passages = [
        item[start : start + 40]
        for item in map(reduced, items)
        for start in rule.passage_starts(len(item))
    ]
    expected = [
        [text_idx, passage_idx, distance]
        for text_idx, text in enumerate(map(reduced, texts))
        for passage_idx, passage in enumerate(passages)
        if (distance := min_edit_distance(passage, text))
        <= len(passage) * error_percent // 100
    ]
    assert expected
    assert PassageIndex(items, rule).search(texts).tolist() == expected


@pytest.mark.parametrize("stride", [1, 20, 100])
def test_item_count_prefilter_preserves_matches_among_many_spurious_hits(
    monkeypatch, stride
):
    rng = random.Random(stride)
    words = [f"{word} " for word in random_strings(60, "abcdé漢", 7)]
    items = random_strings(300, words, 60, seed=2)
    texts = [
        filler + corrupt_text(rng.choice(items), rng)
        for filler in random_strings(150, words, 100, seed=3)
    ]
    index = PassageIndex(items, MatchRule(stride=stride))
    matches = index.search(texts).tolist()
    monkeypatch.setattr(
        index, "_crowded", lambda positions, diagonals: np.arange(len(positions))
    )
    assert matches and matches == index.search(texts).tolist()


def test_full_index_is_small_enough_to_broadcast():
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("z"), (INDEX_BLOCK_CHARS // 2_080, 2_000), np.uint8
    )
    items = [row.tobytes().decode() for row in letters] + ["𠀀" * 40]
    index = PassageIndex(items, MatchRule())
    assert len(pickle.dumps(index)) < 125_000_000
    assert set(
        index.item_of[index.search([items[-2][700:900], "unrelated " * 50])[:, 1]]
    ) == {len(items) - 2}


@pytest.mark.parametrize("index_chars", [10**6, 200])
def test_handles_edge_cases_with_single_or_multiple_index_blocks(spark, index_chars):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, RIDDLE),
        (3, None),
        (4, ""),
        (5, "a text without an id"),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )
    contaminated_rows = [
        (4, "filler " * 50_000 + QUESTION.upper().replace(" ", "\n")),
        (None, RIDDLE.replace("keys", "kays")),
        *[(40, f"{QUESTION[:90]} {RIDDLE}")] * 2,
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    expected_contaminated = [
        (4, True, 1, [1], 0, 1.0),
        (None, True, 1, [None], 1, 1.0),
        *[(40, True, 2, [None, 1], 0, 1.0)] * 2,
    ]
    expected_clean = [(doc_id, False, 0, [], None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_multiset(
        detect_contamination(docs, benchmark, index_chars=index_chars)
    ) == to_multiset(expected_clean + expected_contaminated)
    clean_docs = drop_contaminated_docs(docs, benchmark, index_chars=index_chars)
    assert clean_docs.dtypes == docs.dtypes
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark):
    benchmark = create_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    assert detect_contamination(create_documents_df(spark, []), benchmark).isEmpty()
    assert (
        not detect_contamination(
            create_documents_df(spark, [(1, QUESTION)]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )


def test_benchmark_leaks_finds_exact_matches_without_false_positives(spark, small_data):
    items = {
        item_id: reduced(text)
        for item_id, text in read_stored_rows(
            small_data, "benchmark", "item_id", "text"
        )
    }
    texts = {
        doc_id: reduced(text)
        for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text")
    }
    matches = set(
        to_multiset(
            queries.benchmark_leaks(spark, small_data).selectExpr(
                "doc_id", "explode(item_ids)"
            )
        )
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert exact_matches and exact_matches <= matches
    assert all(
        min_edit_distance(items[item_id], texts[doc_id]) < len(items[item_id]) / 2
        for doc_id, item_id in matches - exact_matches
    )
