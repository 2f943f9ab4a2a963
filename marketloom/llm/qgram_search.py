"""Approximate string matching for many short passages, using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of n characters that matches with at most k edits shares at least n - q + 1 - kq
q-grams with the matched substring, all on k + 1 adjacent diagonals. Only a band of diagonals with that many hits
can contain a match (based on Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length", 2006).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from marketloom.llm.arrays import lengths_to_offsets, iter_row_slices, ranges, find_runs

MAX_Q = 12
# Longer q-grams give fewer false positives, but fewer survive edits. This is the minimum fraction that must survive.
MIN_SURVIVING_QGRAM_RATIO = 1 / 8
# Hash table slots per q-gram, subject to the size limit set by MAX_HASH_BITS.
SLOTS_PER_GRAM = 32
MAX_HASH_BITS = 23
HITS_AT_ONCE = 1_000_000
BAND_BATCH_SIZE = 20_000

_BETWEEN_TEXTS, _SPACE = 0, ord(" ")
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching an item in text normalised to lowercase words and single spaces.

    An item's passages are sliding windows of ``passage_chars`` that start every ``stride`` characters, plus a final
    window aligned to its end. A shorter item is a single passage, but items below ``min_chars`` are skipped because
    they would match by chance. The maximum edit distance is ``error_percent`` of the passage length, rounded down.
    """

    passage_chars: int = 80
    stride: int = 20
    min_chars: int = 30
    error_percent: int = 8

    def __post_init__(self):
        if not (
            0 <= self.error_percent < 50
            and 0 < self.min_chars <= self.passage_chars
            and self.stride > 0
        ):
            raise ValueError(
                f"{self} needs positive lengths and fewer edits than half a passage"
            )

    def passage_starts(self, length: int) -> list[int]:
        last_start = max(0, length - self.passage_chars)
        return (
            [*range(0, last_start, self.stride), last_start]
            if length >= self.min_chars
            else []
        )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_alnum = np.strings.isalnum(characters)
    folded = np.full(len(characters), " ")
    folded[is_alnum] = np.strings.lower(characters[is_alnum])
    return folded.view(np.uint32)


def _normalise(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised texts as code points padded with ``gap`` separators, plus their starts and lengths."""
    padding = " " * gap
    codes = _build_case_fold_table().take(
        np.frombuffer(padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    )
    gap_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + gap
    )
    codes[gap_starts[:, None] + np.arange(gap)] = _BETWEEN_TEXTS
    # Collapse repeated spaces and strip leading and trailing spaces from each text.
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] > _SPACE
    codes = codes[keep_mask]
    gap_starts = np.flatnonzero(codes == _BETWEEN_TEXTS)[::gap]
    starts = gap_starts[:-1] + gap
    ends = gap_starts[1:] - (codes[gap_starts[1:] - 1] == _SPACE)
    codes[ends] = _BETWEEN_TEXTS
    return codes, starts, ends - starts


def _hash_qgrams(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so they cost time but never lose a match."""
    hashes = np.zeros(max(0, len(codes) - q + 1), np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes >> (32 - bits)


class PassageIndex:
    """The passages of a set of items, with an inverted index from each q-gram to its positions in the items.

    Passages overlap, so they are stored as ranges into the item text and each position is indexed only once.
    """

    def __init__(self, items: Sequence[str], rule: MatchRule):
        codes, item_starts, item_lengths = _normalise(items, rule.passage_chars)
        windows = [
            (item, start)
            for item, length in enumerate(item_lengths)
            for start in rule.passage_starts(length)
        ]
        self.item_of, starts = np.array(windows, np.int64).reshape(-1, 2).T
        self._rule = rule
        self._codes = codes.astype(np.min_scalar_type(codes.max()))
        self._starts = starts + item_starts[self.item_of]
        self._lengths = np.minimum(item_lengths[self.item_of], rule.passage_chars)
        self._ends = self._starts + self._lengths
        # Items are ``passage_chars`` apart, so a block of that size overlaps at most one item. Map each block to a
        # passage of that item.
        block_ends = np.arange(0, len(codes), rule.passage_chars) + rule.passage_chars
        self._passage_near = np.searchsorted(self._starts, block_ends) - 1
        self._budgets = self._lengths * rule.error_percent // 100
        # Bands start every ``step`` diagonals and are twice as wide, so any k + 1 adjacent diagonals fit in one band.
        self._step = int(self._budgets.max(initial=1))

        self._q = next(
            q
            for q in range(MAX_Q, 0, -1)
            if (self._needed(q) >= MIN_SURVIVING_QGRAM_RATIO * self._lengths).all()
        )
        self._thresholds = self._needed(self._q)
        positions = ranges(
            item_starts,
            np.where(item_lengths >= rule.min_chars, item_lengths - self._q + 1, 0),
        )
        self._bits = min(
            MAX_HASH_BITS, (SLOTS_PER_GRAM * len(positions) + 1).bit_length()
        )
        hashes = _hash_qgrams(codes, self._q, self._bits)[positions]
        self._places = positions[np.argsort(hashes)].astype(np.int32)
        self._first_entry = lengths_to_offsets(
            np.bincount(hashes, minlength=2**self._bits)
        ).astype(np.int32)
        self._occurs = np.diff(self._first_entry) > 0

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return sorted ``(text index, passage index, minimum edit distance)`` rows, one per matching pair."""
        # The gap exceeds every edit budget, so no match can span two texts.
        codes, starts, _ = _normalise(texts, 2 * self._step)
        match_batches = [np.empty((0, 3), np.int64)]
        for passages, diagonals in self._promising_bands(codes):
            distances, ends = self._align(codes, passages, diagonals)
            text_ids = (
                np.searchsorted(
                    starts, ends - (self._lengths[passages] + 1) // 2, "right"
                )
                - 1
            )
            matches = np.column_stack([text_ids, passages, distances])[
                distances <= self._budgets[passages]
            ]
            match_batches.append(np.unique(matches, axis=0))
        matches = np.unique(np.concatenate(match_batches), axis=0)
        return matches[find_runs(matches[:, 0] << 32 | matches[:, 1])[0]]

    def _needed(self, q: int) -> np.ndarray:
        return self._lengths - q + 1 - self._budgets * q

    def _promising_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band that meets the hit threshold, in bounded batches."""
        band_length = self._rule.passage_chars + 2 * self._step
        for positions, diagonals in self._hits(codes, band_length):
            candidate_hits = self._crowded(positions, diagonals)
            passages, diagonals = self._in_passages(
                positions[candidate_hits], diagonals[candidate_hits]
            )
            bands = passages << 32 | (diagonals + band_length) // self._step
            bands = np.sort(np.concatenate([bands, bands - 1]))
            starts, hit_counts = find_runs(bands)
            bands = bands[starts][hit_counts >= self._thresholds[bands[starts] >> 32]]
            for start in range(0, len(bands), BAND_BATCH_SIZE):
                passages, band_ids = np.divmod(
                    bands[start : start + BAND_BATCH_SIZE], 2**32
                )
                yield passages, band_ids * self._step - band_length

    def _hits(
        self, codes: np.ndarray, band_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item position and diagonal of each q-gram hit, in batches that overlap by ``band_length``.

        The overlap ensures that every band is fully contained in one batch.
        """
        hashes = _hash_qgrams(codes, self._q, self._bits)
        text_positions = np.flatnonzero(self._occurs.take(hashes))
        posting_starts = self._first_entry[hashes[text_positions]]
        counts = self._first_entry[hashes[text_positions] + 1] - posting_starts
        passages_per_hit = self._rule.passage_chars // self._rule.stride + 1
        for batch in iter_row_slices(
            lengths_to_offsets(counts), HITS_AT_ONCE // passages_per_hit
        ):
            span = slice(
                batch.start,
                np.searchsorted(
                    text_positions, text_positions[batch.stop - 1] + band_length
                ),
            )
            positions = self._places.take(ranges(posting_starts[span], counts[span]))
            yield positions, np.repeat(text_positions[span], counts[span]) - positions

    def _crowded(self, positions: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return the indices of hits whose band has enough hits for the same item, dropping most false positives.

        Counts use a small hash table to avoid sorting. Collisions can only overcount, so no match is lost.
        """
        nearby_passages = self._passage_near.take(positions // self._rule.passage_chars)
        num_slots = 1 << len(positions).bit_length()
        slots = (
            self.item_of[nearby_passages] * _HASH_MULTIPLIER + diagonals // self._step
        ) & (num_slots - 1)
        counts = np.bincount(slots, minlength=num_slots)
        band_counts = counts + np.maximum(np.roll(counts, 1), np.roll(counts, -1))
        return np.flatnonzero(
            band_counts.take(slots) >= self._thresholds.take(nearby_passages)
        )

    def _in_passages(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each hit to every passage that contains it, with the passage's implied start offset in the texts."""
        first_passages = np.searchsorted(self._ends, positions + self._q)
        counts = np.maximum(
            np.searchsorted(self._starts, positions, "right") - first_passages, 0
        )
        passages = ranges(first_passages, counts)
        return passages, np.repeat(diagonals, counts) + self._starts[passages]

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance to a substring within its band, and that substring's end."""
        width = 2 * self._step
        lengths = self._lengths[passages]
        passage_codes = self._codes.take(
            np.arange(self._rule.passage_chars)[:, None] + self._starts[passages]
        )
        text_codes = codes.take(
            np.arange(len(passage_codes) + width)[:, None] + diagonals, mode="clip"
        )
        insertions = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passages)), np.int32)
        for row, characters in enumerate(passage_codes):
            next_costs = costs + (text_codes[row : row + width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - insertions) + insertions,
                where=row < lengths,
            )
        return costs.min(axis=0), diagonals + costs.argmin(axis=0) + lengths
