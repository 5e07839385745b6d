"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

# Words are split into runs of at most this many bytes to bound the number of steps per pass.
MAX_RUN_BYTES = 1024
LATTICE_BYTES = 2**17


class PieceTrie:
    """A trie of byte-string pieces. All 256 bytes are required so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(bytes([byte]) not in piece_to_id for byte in range(256)):
            raise ValueError("the vocabulary does not have a piece for every byte")
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])

    def matches(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """For each length, yield the starts, ends and piece IDs of matches within ``limits``."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        for length in count(1):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._pieces[nodes]
            yield np.array([starts, starts + length, piece_ids])[:, piece_ids >= 0]
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return


class Lattice:
    """A segmentation lattice over byte runs: one state per byte boundary, one edge per match."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray) -> None:
        run_by_byte = parent_indices(bounds)
        starts, ends, self._pieces = np.hstack(
            list(trie.matches(data, bounds[1:][run_by_byte]))
        )
        self._runs = run_by_byte[starts]
        self._sources, self._targets = starts + self._runs, ends + self._runs
        run_indices = np.arange(len(bounds) - 1)
        self._firsts = bounds[:-1] + run_indices
        self._lasts = bounds[1:] + run_indices

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per run and model, marginalised over all segmentations.

        ``log_probabilities`` has a row for each piece and a column for each model.
        """
        forward = self._sweep(
            self._firsts, self._sources, self._targets, log_probabilities
        )
        return forward[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, run_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting each run by ``run_counts``."""
        forward = self._sweep(
            self._firsts, self._sources, self._targets, log_probabilities
        )
        backward = self._sweep(
            self._lasts, self._targets, self._sources, log_probabilities
        )
        edge_scores = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._runs])
        return np.bincount(
            self._pieces, posteriors * run_counts[self._runs], len(log_probabilities)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp the paths from each run's origin to each state, vectorised across runs."""
        num_states = self._lasts[-1] + 1
        distances = np.abs(targets - origins[self._runs])
        order = np.argsort(distances * num_states + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        state_scores = np.zeros((num_states, *log_probabilities.shape[1:]))
        for start, end in pairwise(run_bounds(distances[order])):
            group_starts = run_bounds(targets[start:end])[:-1]
            path_scores = state_scores.take(
                sources[start:end], 0
            ) + log_probabilities.take(piece_ids[start:end], 0)
            state_scores[targets[start + group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return state_scores


def build_word_lattices(
    trie: PieceTrie, words: pa.StringArray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word index per run, lattice) for size-bounded chunks of space-prefixed words."""
    prefixed = pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
    bounds = lengths_to_bounds(pc.binary_length(prefixed).to_numpy())
    runs_per_word = -(-np.diff(bounds) // MAX_RUN_BYTES)
    word_indices = parent_indices(lengths_to_bounds(runs_per_word))
    bounds = np.append(
        bounds[word_indices] + concat_ranges(0, runs_per_word) * MAX_RUN_BYTES,
        bounds[-1],
    )
    for start, end in pairwise(run_bounds(bounds[:-1] // LATTICE_BYTES)):
        chunk_bounds = bounds[start : end + 1]
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)[
            chunk_bounds[0] : chunk_bounds[-1]
        ]
        yield word_indices[start:end], Lattice(
            trie, data, chunk_bounds - chunk_bounds[0]
        )
