"""Subword segmentation lattices and the forward-backward algorithm for unigram models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marketloom.llm.arrays import IntHashMap, get_column_buffers, lengths_to_offsets


class PieceTrie:
    """A trie of reversed vocabulary pieces. The vocabulary must include every single-byte piece."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.children = IntHashMap(children, -1)
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice over non-empty words, with an edge from the start to the end of each piece occurrence.

    Node 0 is the start of every word, and each byte is followed by its own node. Nodes are ordered by depth within
    their word, so each dynamic programming step is vectorised across all words.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = get_column_buffers(words)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        ends = np.argsort(depths, kind="stable")
        node_after = np.empty(len(data), np.int64)
        node_after[ends] = np.arange(1, len(data) + 1)

        edges = []
        starts = ends
        states = np.zeros(len(data), np.int64)
        while len(ends):
            states = trie.children[states << 8 | data[starts]].astype(np.int64)
            pieces = np.where(states >= 0, trie.piece_at[states], -1)
            has_prefix = depths[starts] > 0
            found = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    node_after[starts[found] - 1] * has_prefix[found],
                    node_after[ends[found]],
                    pieces[found],
                )
            )
            extendable = np.flatnonzero((states >= 0) & has_prefix)
            starts = starts[extendable] - 1
            ends = ends[extendable]
            states = states[extendable]
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(targets, kind="stable")

        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._first_edge = lengths_to_offsets(np.bincount(targets))
        self._first_node = 1 + lengths_to_offsets(np.bincount(depths))
        self._word_ends = node_after[offsets[1:] - 1]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations.

        ``log_probs`` has a row per piece and a column per model.
        """
        return self._forward(log_probs)[self._word_ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighting segmentations by their probability."""
        forward = self._forward(log_probs[:, None])[:, 0]
        edge_counts = np.exp(
            forward[self._sources] + log_probs[self._pieces] - forward[self._targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._word_ends] = word_counts
        for depth in reversed(range(len(self._first_node) - 1)):
            _, edges = self._step(depth)
            edge_counts[edges] *= node_counts[self._targets[edges]]
            node_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._first_node[-1], log_probs.shape[1]))
        for depth in range(len(self._first_node) - 1):
            nodes, edges = self._step(depth)
            path_scores = forward.take(self._sources[edges], axis=0) + log_probs.take(
                self._pieces[edges], axis=0
            )
            forward[nodes] = np.logaddexp.reduceat(
                path_scores, self._first_edge[nodes] - edges.start
            )
        return forward

    def _step(self, depth: int) -> tuple[slice, slice]:
        """Return slices for the nodes at ``depth`` and their incoming edges."""
        start = self._first_node[depth]
        stop = self._first_node[depth + 1]
        return slice(start, stop), slice(
            self._first_edge[start], self._first_edge[stop]
        )
