"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from marketloom.errors import MarketloomError
from marketloom.llm import queries, words
from marketloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode, read_ranks
from marketloom.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    to_multiset,
    create_documents_df,
    random_strings,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("memo_bytes", [0, 2_000, words.MEMO_BYTES])
def test_token_ids_match_tiktoken_for_all_bucket_and_cache_sizes(
    tokens, monkeypatch, memo_bytes
):
    monkeypatch.setattr(words, "MEMO_BYTES", memo_bytes)
    texts = (
        edge_case_texts()
        + random_strings(200, "aeht", 600)
        + ["=" * length for length in range(300)]
    )
    tokenizer = ByteBpe(tokens)
    reference_encode = make_reference_encoder(tokens)
    for start in range(0, len(texts), 1_000):
        batch_slice = slice(start, start + 1_500)
        assert tokenizer.encode(pa.array(texts)[batch_slice]).to_pylist() == [
            reference_encode(text) for text in texts[batch_slice]
        ]


def test_ties_merge_leftmost_and_whole_token_matches_skip_merging():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aa", b"xyz"]
    encoded = ByteBpe(tokens).encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_rejects_rank_file_with_missing_bytes(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(MarketloomError):
        read_ranks(str(tmp_path / "short.tiktoken"))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_encode_decode_round_trips_all_rows(spark, tokens, rows):
    tokenizer = ByteBpe(tokens)
    reference_encode = make_reference_encoder(tokens)
    assert to_multiset(
        decode(encode(create_documents_df(spark, rows), tokenizer), tokenizer)
    ) == to_multiset(
        (
            doc_id,
            len(reference_encode(text)) // 4,
            reference_encode(text),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, tokens, small_data):
    reference_encode = make_reference_encoder(tokens)
    assert to_multiset(queries.token_round_trip(spark, small_data)) == to_multiset(
        (
            doc_id,
            len(reference_encode(text)) // 4,
            sha256(reference_encode(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text")
    )
