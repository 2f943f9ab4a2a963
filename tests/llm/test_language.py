"""Tests for language identification: lattice scores against brute-force enumeration, and held-out accuracy."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm import queries
from marketloom.llm.byte_bpe import read_ranks
from marketloom.llm.documents import resolve_tokenizer_path
from marketloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from marketloom.llm.lattice import Lattice, PieceTrie
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    to_multiset,
    create_documents_df,
    random_strings,
    read_stored_rows,
    with_conflicting_columns,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"abab",
    b"cab",
    b"bca",
]


def segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_forward_likelihoods_and_expected_counts_match_enumeration():
    words = [word for word in random_strings(40, "abc", 9) if word]
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES))))
    likelihoods, counts = [], np.zeros(len(PIECES))
    for frequency, word in enumerate(words):
        paths = [
            (path, math.exp(log_probs[path].sum()))
            for path in segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, frequency * prob / likelihoods[-1])
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(log_probs[:, None])[:, 0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(log_probs, np.arange(len(words))) == pytest.approx(
        counts
    )


def test_per_word_scoring_matches_full_text_scoring():
    pieces = read_ranks(resolve_tokenizer_path(queries.LANGUAGE_VOCAB_FILE))
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T)
    model = LanguageModel(PieceTrie(pieces), ["x", "y"], log_probs)
    texts = [text for text in edge_case_texts() if text]
    full_text_scores = Lattice(
        model.trie, pa.array([text.lower() for text in texts])
    ).log_likelihoods(log_probs)
    np.testing.assert_allclose(
        model.log_likelihoods(pa.array(texts)), full_text_scores, rtol=1e-5
    )


def test_identifies_languages_of_held_out_documents(spark, small_data):
    labels = dict(read_stored_rows(small_data, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_edge_case_rows_are_labeled_with_trained_language_or_undetermined(spark):
    examples = [
        ("abab aba", "ab"),
        ("xyz zyx", "xy"),
        ("xyz zyx", "xz"),
        (None, "no"),
        ("123", "no"),
        ("abc", None),
    ]
    model = fit_language_model(
        with_conflicting_columns(
            create_df(spark, "text string, lang string", examples * 2)
        ),
        PIECES,
        iterations=1,
    )
    assert model.languages == ["ab", "xy", "xz"]
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS + [(30, "ABAB"), (31, "zyx xyz"), (32, "другой язык")]
    )
    predictions = identify_languages(docs_df, model).collect()
    expected_undetermined = [
        (doc_id, "und", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ]
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset(expected_undetermined)
    predictions_by_id = {
        row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions
    }
    assert predictions_by_id[31] == ("xy", 0.5)
    assert predictions_by_id[32][0] in model.languages and predictions_by_id[32][1] == 0
    filtered_df = filter_by_language(docs_df, model, ["ab"], min_score=0.9)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        row[:1] for row in predictions if row.lang_pred == "ab" and row.score >= 0.9
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, "text string, lang string", []), PIECES)
    assert to_multiset(
        identify_languages(create_documents_df(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "und", 0.0)])
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
