"""Subword segmentation lattices and forward-backward sums over them (Kudo, 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from rowferry.llm.kernels import ragged

_SPACE = ord(" ")


class PieceTrie:
    """A byte trie of distinct `pieces`. Every single byte must be a piece, and a space may only start a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first byte index, last byte index and piece id of every match, shortest first.

        The trie traversal is vectorised across all start positions.
        """
        padded, matches = np.append(data, _SPACE), []
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes << 8 | padded[starts + len(matches)]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + len(matches),
                    piece_ids[piece_ids >= 0],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


def _propagate_log_sums(
    sums: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    steps: np.ndarray,
) -> None:
    """Propagate log-space `sums` along edges in place, in `steps` order. Targets must be distinct within a step."""
    order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
    for start, end in pairwise(ragged.lengths_to_offsets(np.bincount(steps)).tolist()):
        edges = order[start:end]
        step_targets = targets[edges]
        sums[step_targets] = np.logaddexp(
            sums[step_targets], sums[sources[edges]] + weights[edges]
        )


class Lattice:
    """A lattice over one or more space-prefixed `words`, with pieces as edges between byte positions.

    All paths pass through any position that no piece crosses. The lattice is split at these positions into independent
    *sections*, which are processed together in vectorised passes.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = ragged.from_binaries(words)
        prefixed = np.insert(data, offsets[:-1], _SPACE)
        starts, ends, self._pieces = trie.occurrences(prefixed)

        max_ends = np.zeros(len(prefixed), np.int32)
        np.maximum.at(max_ends, starts, ends)
        bounds = np.append(
            0,
            np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(len(prefixed)))
            + 1,
        )
        self._word_offsets = np.searchsorted(bounds, offsets + np.arange(len(offsets)))
        # A section of n bytes has n + 1 nodes.
        self._sections = ragged.lengths_to_row_ids(np.diff(bounds)).astype(np.int32)[
            starts
        ]
        self._sources, self._targets = (
            starts + self._sections,
            ends + self._sections + 1,
        )
        node_offsets = bounds + np.arange(len(bounds))
        self._entries = node_offsets[:-1]
        self._exits = node_offsets[1:] - 1

    def _from(self, start_nodes: np.ndarray) -> np.ndarray:
        sums = np.full(self._exits[-1] + 1, -np.inf)
        sums[start_nodes] = 0
        return sums

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        sums = self._from(self._entries)
        _propagate_log_sums(
            sums,
            self._sources,
            self._targets,
            weights,
            self._sources - self._entries[self._sections],
        )
        return sums

    def log_marginals(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return ragged.row_sums(
            self._forward(piece_scores[self._pieces])[self._exits], self._word_offsets
        )

    def expected_counts(
        self, piece_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        weights = piece_scores[self._pieces]
        forward = self._forward(weights)
        backward = self._from(self._exits)
        exits = self._exits[self._sections]
        _propagate_log_sums(
            backward, self._targets, self._sources, weights, exits - self._targets
        )
        posteriors = np.exp(
            forward[self._sources] + weights + backward[self._targets] - forward[exits]
        )
        frequencies = np.repeat(word_counts, np.diff(self._word_offsets))[
            self._sections
        ]
        return np.bincount(self._pieces, posteriors * frequencies, len(piece_scores))
