"""Pretokenize texts at boundaries that no token crosses, so expensive work runs once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    build_binary_column,
    get_column_buffers,
    concat_binary_rows,
    iter_row_slices,
)

MEMO_BYTES = 48 * 1024 * 1024
# Block size for pretokenization. Smaller blocks use less memory, but each one requires a scan of the cache.
WORD_BLOCK_BYTES = 4 * 1024 * 1024
# Block size for computing the results of uncached words.
COMPUTE_BLOCK_BYTES = 384 * 1024


class PretokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is the concatenation of ``distinct[index[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: pa.Array) -> PretokenizedTexts:
    """Split before a space or newline that ends a whitespace run, and between an ASCII letter and "," or "."."""
    data, offsets = get_column_buffers(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3, and special tokens start with "<".
    can_start_word = (
        (data > ord(" "))
        & (data != 0xC2)
        & ((data < 0xE1) | (data > 0xE3))
        & (data != ord("<"))
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & can_start_word[1:]
    # The lookahead from a text's last byte reads into the next text, so it must not trigger a split.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = build_binary_column(data, starts).view(pa.string()).dictionary_encode()
    return PretokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class WordCache:
    """Cache of per-word ``compute`` results. Once it reaches ``MEMO_BYTES``, uncached words are recomputed each time."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        block_bytes: int = COMPUTE_BLOCK_BYTES,
    ):
        self._compute = compute
        self._portion = block_bytes
        # Use chunked arrays so that appending never copies existing cache entries.
        self._words = pa.chunked_array([], pa.string())
        self._results = pa.chunked_array([], pa.binary())

    def of_words(self, words: pa.Array) -> pa.Array:
        """Return the binary result for each word. ``words`` must be distinct."""
        positions = pc.index_in(self._words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached = self._results.filter(positions.is_valid()).chunks
        new_words = words.take(miss_indices)
        computed = [
            self._compute(new_words[block])
            for block in iter_row_slices(
                get_column_buffers(new_words)[1], self._portion
            )
        ]
        if computed and self._words.nbytes + self._results.nbytes < MEMO_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._results = pa.chunked_array([*self._results.chunks, *computed])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return (
            pa.chunked_array(cached + computed, pa.binary())
            .combine_chunks()
            .take(order)
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated per-word results for each text."""
        words = pretokenize(texts)
        return concat_binary_rows(
            self.of_words(words.distinct).take(words.index), words.offsets
        )
