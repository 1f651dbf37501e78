"""Forward-backward algorithm over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from stowline.llm.arrays import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    get_row_indices,
    concat_ranges,
)


class Vocabulary:
    """A trie of byte pieces. Every single byte is included, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = [bytes([byte]) for byte in range(256)]
        self.pieces = sorted({*pieces, *single_bytes} - {b""})
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(2, len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate([*single_bytes, *sorted(prefixes)])
        }
        transitions = [
            node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in sorted(prefixes)
        ]
        self._steps = pd.Index(transitions, dtype=np.int64)
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(start, length, piece)`` for each match in ``data`` ending by ``limits[start]``."""
        matches = []
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        while len(starts):
            length = len(matches) + 1
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (starts[terminal], np.full(len(terminal), length), pieces[terminal])
            )
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            transitions = self._steps.get_indexer(
                nodes[in_bounds] << 8 | data[starts + length]
            )
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            nodes = transitions[active] + 256
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for non-empty words: a node per byte boundary, an edge per piece.

    ``probabilities`` has a row per piece and a column per model, and must be positive.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        self._lengths = np.diff(offsets)
        word_indices = get_row_indices(self._lengths)
        starts, lengths, self._pieces = vocabulary.occurrences(
            data, offsets[1:][word_indices]
        )
        self._words = word_indices[starts]
        self._tails = starts + self._words
        self._heads = self._tails + lengths
        self._depths = concat_ranges(0, self._lengths + 1)
        self._ends = sizes_to_offsets(self._lengths + 1)[1:] - 1

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log marginal likelihood over all segmentations, per word and model."""
        return self._forward(probabilities)[self._ends]

    def expected_counts(
        self, probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting words by ``counts``."""
        model = probabilities[:, None]
        reverse_depths = np.repeat(self._lengths, self._lengths + 1) - self._depths
        forward = self._forward(model)[:, 0]
        backward = self._sweep(model, self._heads, self._tails, reverse_depths, 1)[:, 0]
        log_outside = (
            forward[self._tails]
            + backward[self._heads]
            - forward[self._ends][self._words]
        )
        edge_counts = (
            np.exp(log_outside) * probabilities[self._pieces] * counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(probabilities))

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(probabilities, self._tails, self._heads, self._depths, -1)

    def _sweep(
        self,
        probabilities: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        neighbour_offset: int,
    ) -> np.ndarray:
        """Return the log-sum over all paths into each node, level by level across all words.

        Each sum is scaled by that of the node at ``neighbour_offset``, so long words don't underflow.
        """
        edge_levels = levels[targets]
        order = np.argsort(
            edge_levels.astype(np.min_scalar_type(levels.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        log_sums = np.zeros((len(levels), probabilities.shape[1]))
        node_slots = np.zeros(len(levels), np.int64)
        level_sizes = np.bincount(levels)[1:]
        for n_nodes, (start, end) in zip(
            level_sizes, pairwise(np.cumsum(np.bincount(edge_levels)))
        ):
            # Single-byte edges sort first within a level, and there is exactly one per node.
            edge_targets = targets[start:end]
            nodes = targets[start : start + n_nodes]
            node_slots[nodes] = np.arange(n_nodes)
            log_scale, edge_slots = (
                log_sums.take(nodes + neighbour_offset, axis=0),
                node_slots[edge_targets],
            )
            log_ratios = log_sums.take(sources[start:end], axis=0) - log_scale.take(
                edge_slots, axis=0
            )
            path_probs = np.exp(log_ratios) * probabilities.take(
                pieces[start:end], axis=0
            )
            log_sums[nodes] = (
                log_scale
                + np.log([np.bincount(edge_slots, probs) for probs in path_probs.T]).T
            )
        return log_sums
