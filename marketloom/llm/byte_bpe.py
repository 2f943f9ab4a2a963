"""Byte-level BPE using the ranks in a ``.tiktoken`` file, with merges vectorised across pieces in NumPy."""

import base64
import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from marketloom.errors import MarketloomError
from marketloom.llm.arrays import (
    TOKEN_ID_DTYPE,
    IntHashMap,
    build_binary_column,
    get_column_buffers,
    concat_binary_rows,
    lengths_to_offsets,
    ranges,
)
from marketloom.llm.documents import select_id_and_text
from marketloom.llm.tasks import map_blocks
from marketloom.llm.words import WORD_BLOCK_BYTES, WordCache

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pieces are bucketed by length into the narrowest matrix that fits them.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)

_PAD = _NO_MERGE = 2**31 - 1


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file's tokens in rank order. Ranks must be contiguous and cover all 256 single-byte tokens."""
    with open(path, "rb") as file:
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in filter(None, map(bytes.split, file))
        }
    if (
        tokens_by_rank.keys() != set(range(len(tokens_by_rank)))
        or sum(len(token) == 1 for token in tokens_by_rank.values()) != 256
    ):
        raise MarketloomError(
            f"{path} has gaps in its ranks or lacks some single bytes"
        )
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


class ByteBpe:
    """A byte-level BPE tokeniser in which a token's id is also the rank of every merge that produces it."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ids = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [self._ids[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            self._ids[token[:split_pos]] << 32 | self._ids[token[split_pos:]]: rank
            for rank, token in enumerate(tokens)
            for split_pos in range(1, len(token))
            if token[:split_pos] in self._ids and token[split_pos:] in self._ids
        }
        self._merges = IntHashMap(merges, _NO_MERGE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._memo.of_texts(texts)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        split = regex.compile(SPLIT_PATTERN).findall
        pieces = pa.array(
            [split(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.list_(pa.binary()),
        )
        return concat_binary_rows(
            self._encode_pieces(pieces.values), pieces.offsets.to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Merge each piece in place within its own byte range, then drop the remaining padding."""
        data, offsets = get_column_buffers(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for prev_width, width in pairwise((1, *BUCKET_WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            positions = ranges(starts[bucket], lengths[bucket])
            token_mask = np.arange(width) < lengths[bucket, None]
            matrix = np.full((len(bucket), width + 2), _PAD, np.int32)
            matrix[:, 1:-1][token_mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[:, 1:-1][token_mask]
        for piece_idx in np.flatnonzero(lengths > BUCKET_WIDTHS[-1]):
            ids[offsets[piece_idx] : offsets[piece_idx + 1]] = self._merge_long_piece(
                pieces[piece_idx].as_py()
            )
        # A piece found in the vocabulary encodes as that token, even if no sequence of merges produces it.
        exact_ids = pc.index_in(pieces, value_set=self.tokens).fill_null(-1).to_numpy()
        ids[np.repeat(exact_ids >= 0, lengths)] = _PAD
        ids[starts[exact_ids >= 0]] = exact_ids[exact_ids >= 0]
        return build_binary_column(
            ids[ids != _PAD].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(ids != _PAD)[offsets],
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost lowest-rank pair and shift the rest left, until no mergeable pairs remain.

        The first and last columns are padding, so that every merged token has two neighbours.
        """
        merged = np.full_like(ids, _PAD)
        rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            active = min_rank != _NO_MERGE
            merged[rows[~active], : ids.shape[1]] = ids[~active]
            rows = rows[active]
            ids = ids[active]
            ranks = ranks[active]
            merge_pos = merge_pos[active]
            min_rank = min_rank[active]

            row_idx = np.arange(len(rows))
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[row_idx, merge_pos] = min_rank
            ranks[row_idx, merge_pos - 1] = self._rank(
                ids[row_idx, merge_pos - 1], min_rank
            )
            ranks[row_idx, merge_pos] = self._rank(
                min_rank, ids[row_idx, merge_pos + 1]
            )
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[left.astype(np.int64) << 32 | right]

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_merge_rows`` using a heap, to avoid quadratic time on long pieces."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and ends[start] < size
                and (token := piece[start : ends[ends[start]]]) in self._ids
            ):
                heapq.heappush(
                    heap, (self._ids[token], start, ends[start], start + len(token))
                )

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == stop:
                ends[start], ends[middle], prev_starts[stop] = stop, None, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ids[piece[start:stop]] if stop else _PAD
            for start, stop in enumerate(ends)
        ]


def encode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Tokenise each document into ``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian uint32 values.

    Null or empty text produces no ids. Texts are never truncated, and special token strings are encoded as
    ordinary text. No shuffle is required.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        ids = broadcast_vocab.value.encode(batch["text"])
        return (
            batch["doc_id"],
            np.diff(get_column_buffers(ids)[1]) // TOKEN_ID_DTYPE.itemsize,
            ids,
        )

    return map_blocks(
        select_id_and_text(docs),
        "text",
        encode_batch,
        "doc_id bigint, n_tokens bigint, ids binary",
        WORD_BLOCK_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return the three columns from ``encode`` plus the ``decoded`` bytes, which are empty for null ids."""
    tokens = vocabulary.tokens

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        data, offsets = get_column_buffers(batch["ids"])
        return *batch.columns, concat_binary_rows(
            tokens.take(data.view(TOKEN_ID_DTYPE)), offsets // TOKEN_ID_DTYPE.itemsize
        )

    encoded_docs = encoded.select("doc_id", "n_tokens", "ids")
    return map_blocks(
        encoded_docs,
        "ids",
        decode_batch,
        "doc_id bigint, n_tokens bigint, ids binary, decoded binary",
    )
