"""Flat NumPy representations of ragged arrays, used by tasks that process batches of text."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Token ids are passed between operators as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def iter_row_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total length of at most ``max_length``. Longer rows get their own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_column_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the row offsets into it."""
    is_large_type = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows contain the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def concat_binary_rows(column: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the rows of a binary column between consecutive row indices in ``group_offsets``."""
    data, offsets = get_column_buffers(column)
    return build_binary_column(data, offsets[group_offsets])


class IntHashMap:
    """A read-only hash table from non-negative integers to integers, with vectorised lookups."""

    def __init__(self, entries: Mapping[int, int], missing: int):
        bits = (4 * len(entries) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        keys = np.fromiter(entries, np.int64, len(entries))
        home_slots = self._homes(keys)
        order = np.argsort(home_slots)
        positions = np.arange(len(keys))
        # Linear probing: in home slot order, each key takes its home slot or the slot after the previous key.
        slots = np.maximum.accumulate(home_slots[order] - positions) + positions
        self._keys = np.full(slots.max(initial=2**bits) + 2, -1, np.int64)
        self._values = np.full(len(self._keys), missing, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.fromiter(entries.values(), np.int32, len(entries))[
            order
        ]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        query_keys = keys.ravel()
        slots = self._homes(query_keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != query_keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != query_keys[pending]) & (slot_keys >= 0)]
        return self._values[slots].reshape(keys.shape)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_MULTIPLIER >> self._shift).view(
            np.int64
        )
