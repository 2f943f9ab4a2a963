"""Re-Pair compression of token id sequences (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Rather than one pair at a time, each pass replaces all frequent pairs, except where a more frequent pair overlaps.
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets, ranges, find_runs

# Storing a rule costs two to three symbols, so less frequent pairs would save little or no space.
MIN_PAIR_FREQUENCY = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

_HEADER_DTYPE = np.dtype([("count", "<u8"), ("bits", "u1")])


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids; symbol ``terminals + r`` is the pair ``rules[r]``.

    Rule ``r`` expands to ``lengths[r]`` token ids, and ``sequence`` expands to the original input.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        start = min(start, stop)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], TOKEN_ID_DTYPE)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]

    def packed(self) -> dict[str, int | bytes]:
        """Serialize the fields for storage, encoding each array as its length, bit width and bit planes."""
        arrays = {
            "rules": self.rules.ravel(),
            "lengths": self.lengths,
            "sequence": self.sequence,
        }
        return {"terminals": self.terminals} | {
            name: _pack_integers(values) for name, values in arrays.items()
        }

    @classmethod
    def unpacked(cls, fields: dict[str, int | bytes]) -> "Grammar":
        rules, lengths, sequence = (
            _unpack_integers(fields[name]) for name in ("rules", "lengths", "sequence")
        )
        return cls(fields["terminals"], rules.reshape(-1, 2), lengths, sequence)


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols."""
    sequence = ids.astype(np.int32)
    num_terminals = int(ids.max(initial=0)) + 1
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(num_terminals, np.int64)
    # An infrequent pair never becomes frequent, so only recount positions that were frequent or have a new neighbour.
    is_candidate = np.ones(len(sequence), bool)
    while True:
        pairs, ranks = _rank_pairs(
            sequence, np.flatnonzero(is_candidate[:-1]), len(lengths)
        )
        is_candidate = ranks > 0
        positions = _select_non_overlapping_pairs(ranks)
        pair_indices = ranks[positions] - 1
        is_frequent = (
            np.bincount(pair_indices, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
        )
        positions = positions[is_frequent[pair_indices]]
        pair_indices = pair_indices[is_frequent[pair_indices]]
        pairs = pairs[is_frequent]

        sequence[positions] = (len(lengths) - 1 + np.cumsum(is_frequent))[pair_indices]
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        is_candidate[positions - 1] = True
        retained = np.ones(len(sequence), bool)
        retained[positions + 1] = False
        retained = np.flatnonzero(retained)
        sequence = sequence.take(retained)
        is_candidate = is_candidate.take(retained)
        if len(positions) <= MIN_GAIN * len(sequence):
            return Grammar(num_terminals, rules, lengths[num_terminals:], sequence)


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs at ``positions``, rarest first, and each position's 1-based pair rank (0 if none)."""
    keys = sequence.take(positions) * np.int64(num_symbols)
    keys += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if num_symbols**2 << position_bits < 2**63:
        # Sorting keys with their positions packed into the low bits is several times faster than argsort.
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & (2**position_bits - 1)
        keys >>= position_bits
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
    starts, counts = find_runs(keys)
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    # Break ties randomly; otherwise a repeated passage might have only one pair that outranks both its neighbours.
    frequent_indices = np.random.default_rng(0).permutation(frequent_indices)
    frequent_indices = frequent_indices[
        np.argsort(counts[frequent_indices], kind="stable")
    ]
    starts = starts[frequent_indices]
    counts = counts[frequent_indices]
    ranks = np.zeros(len(sequence), np.int32)
    ranks[positions[ranges(starts, counts)]] = np.repeat(
        np.arange(1, len(starts) + 1, dtype=np.int32), counts
    )
    return np.column_stack(np.divmod(keys[starts], num_symbols)), ranks


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of local rank maxima, plus the local maxima among the pairs that do not overlap them."""
    padded = np.pad(ranks, 1)
    left = padded[:-2]
    current = padded[1:-1]
    right = padded[2:]
    # In a run of identical symbols, drop every other pair to avoid overlaps.
    tied = np.flatnonzero((current == left) & (current > 0))
    starts, counts = find_runs(tied - np.arange(len(tied)))
    current[tied[(tied - np.repeat(tied[starts], counts)) % 2 == 0]] = 0
    is_local_max = (current > left) & (current > right)
    for adjacent_ranks in (left, right):
        adjacent_ranks *= ~is_local_max
    return np.flatnonzero((current > left) & (current > right))


def _pack_integers(values: np.ndarray) -> bytes:
    bit_width = int(values.max(initial=0)).bit_length()
    byte_planes = np.ascontiguousarray(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    bit_planes = (
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8)) for bit in range(bit_width)
    )
    return b"".join(
        [np.array((len(values), bit_width), _HEADER_DTYPE).tobytes(), *bit_planes]
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    count, bit_width = np.frombuffer(packed, _HEADER_DTYPE, 1).item()
    bit_planes = np.frombuffer(packed, np.uint8)[_HEADER_DTYPE.itemsize :].reshape(
        bit_width, -(-count // 8)
    )
    byte_planes = np.zeros((4, count), np.uint8)
    for bit, plane in enumerate(bit_planes):
        byte_planes[bit // 8] |= np.unpackbits(plane, count=count) * np.uint8(
            1 << bit % 8
        )
    return np.column_stack(list(byte_planes)).view("<u4").ravel()
