"""Tests for grammar compression and token files: lossless round trips, and token IDs against the tokenizers library."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.llm import queries
from marketloom.llm.documents import resolve_tokenizer_path
from marketloom.llm.grammar import Grammar, compress
from marketloom.llm.token_files import (
    TextEncoder,
    read_documents,
    read_span,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    to_multiset,
    create_documents_df,
    read_stored_rows,
)


def reference_token_ids(texts, name=queries.WORD_TOKENIZER_FILE, end=()):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    *[st.integers(0, 300)] * 2,
)
def test_serialized_grammar_round_trips_any_slice(motif, repeats, start, stop):
    ids = motif * repeats
    grammar = Grammar.unpacked(compress(np.array(ids, "<u4")).packed())
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("motif", [[7], [1, 2, 3], list(range(500))], ids=len)
def test_repeated_patterns_compress_to_nested_rules(motif):
    ids = np.resize(np.array(motif, "<u4"), 60_000)
    grammar = compress(ids)
    assert len(grammar.sequence) < 40 and len(grammar.rules) < len(motif) + 40
    assert (grammar.expand() == ids).all()


@pytest.mark.parametrize("by_word", [False, True])
@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_and_full_text_encoding_match_reference(name, by_word):
    texts = edge_case_texts()
    encoder = TextEncoder.from_file(resolve_tokenizer_path(name), by_word)
    for batch in (texts[:2_000], texts, [""], [" only plain words"]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            batch, name
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_reads_documents_and_spans_from_contiguous_token_stream(spark, tmp_path, rows):
    encoder = TextEncoder.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), by_word=True
    )
    write_tokens(
        create_documents_df(spark, rows),
        str(tmp_path),
        encoder,
        end_id=1,
        shard_tokens=30,
    )
    stored_docs = sorted(
        read_documents(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in stored_docs] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert to_multiset((row.doc_id, row.ids) for row in stored_docs) == to_multiset(
        zip(doc_ids, reference_token_ids((text for _, text in rows), end=[1]))
    )
    assert [row.start + row.n_tokens for row in stored_docs] == list(
        accumulate(len(row.ids) // 4 for row in stored_docs)
    )
    span_rows = sorted(read_span(spark, str(tmp_path), 17, 20_001).collect())
    assert (
        b"".join(row.ids for row in span_rows)
        == b"".join(row.ids for row in stored_docs)[4 * 17 : 4 * 20_001]
    )


def test_query_reports_offset_and_checksum_per_document(spark, small_data):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(small_data, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(texts, end=[1])
    lengths = [len(packed) // 4 for packed in ids]
    expected = zip(doc_ids, accumulate(lengths, initial=0), lengths, map(crc32, ids))
    assert to_multiset(queries.stored_tokens(spark, small_data)) == to_multiset(
        expected
    )
