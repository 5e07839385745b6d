"""Top-k maximum inner product search for a batch of queries, using matrix multiplication.

Candidates are searched in batches, in descending order of vector norm. A score cannot exceed the
product of the two norms, so each query prunes the batches that cannot improve its current top k.
"""

from collections.abc import Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.kernels.batches import group_row_indices, to_matrix

CANDIDATE_BATCH_SIZE = 1024
MAX_SCORES_PER_BATCH = 2**18
ROUNDING_TOLERANCE = 1e-13


class CandidateBatch(NamedTuple):
    """A batch of candidates sorted by id. ``longest`` is their maximum vector norm."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float


def index_candidates(
    table: pa.Table, keys: Sequence[str], id_column: str
) -> dict[tuple, list[tuple]]:
    """Build an index from each value of ``keys`` to its candidate batches.

    Batches are plain tuples because a broadcast, unlike a task, does not pickle classes by value.
    """
    table = table.sort_by(id_column)
    ids = table[id_column].to_numpy()
    vectors = to_matrix(table["features"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    index = {}
    for key, row_indices in group_row_indices(table, keys):
        batches = map(
            np.sort,
            _pieces(row_indices[np.argsort(-norms[row_indices])], CANDIDATE_BATCH_SIZE),
        )
        index[key] = [
            (ids[batch], vectors[batch], norms[batch].max()) for batch in batches
        ]
    return index


def match_queries(
    queries: pa.RecordBatch,
    index: dict[tuple, list[tuple]],
    keys: Sequence[str],
    k: int,
    decimals: int | None,
) -> pa.RecordBatch:
    """Replace each query's ``features``, ``cells`` and ``excluded`` ids with its top-k ``matches``.

    ``index`` holds the candidates by their keys and cell. Ties are broken by ascending id.
    """
    top_k = _TopKAccumulator(queries, k, decimals)
    query_indices = queries["cells"].value_parent_indices().to_numpy()
    probes = {name: queries[name].take(query_indices) for name in keys}
    probes["cell"] = queries["cells"].flatten()
    for key, probe_indices in group_row_indices(pa.table(probes), list(probes)):
        for candidates in starmap(CandidateBatch, index.get(key, ())):
            active_indices = top_k.improvable(query_indices[probe_indices], candidates)
            for batch in _pieces(
                active_indices, MAX_SCORES_PER_BATCH // len(candidates.ids)
            ):
                top_k.search(batch, candidates)
    query_keys = queries.drop_columns(["features", "cells", "excluded"])
    return query_keys.append_column("matches", top_k.matches())


def merge_matches(
    parts: pa.RecordBatch, starts: np.ndarray, k: int, decimals: int | None
) -> dict[str, pa.Array]:
    """Merge each query's consecutive rows of partial ``matches`` into its top ``k``."""
    ids, scores = (field.to_numpy() for field in parts["matches"].flatten().flatten())
    query_indices = (
        np.searchsorted(starts, parts["matches"].value_parent_indices(), side="right")
        - 1
    )
    order = np.lexsort((ids, -_round_scores(scores, decimals), query_indices))
    lengths = np.bincount(query_indices, minlength=len(starts))
    top_indices = order[
        np.arange(len(query_indices)) - (lengths.cumsum() - lengths)[query_indices] < k
    ]
    return {
        "matches": _build_match_lists(
            np.minimum(lengths, k), ids[top_indices], scores[top_indices]
        )
    }


class _TopKAccumulator:
    """Tracks each query's top ``k`` ids and scores. Empty slots have a score of ``-inf``."""

    def __init__(self, queries: pa.RecordBatch, k: int, decimals: int | None) -> None:
        self._vectors = to_matrix(queries["features"])
        self._excluded = queries["excluded"]
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._k, self._decimals = k, decimals
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def improvable(
        self, query_indices: np.ndarray, candidates: CandidateBatch
    ) -> np.ndarray:
        """Return the indices of queries whose top ``k`` the batch may improve, given the norms."""
        upper_bound = self._lengths[query_indices] * candidates.longest + self._slack(
            query_indices, candidates
        )
        return query_indices[upper_bound >= self._scores[query_indices, -1]]

    def search(self, query_indices: np.ndarray, candidates: CandidateBatch) -> None:
        """Score a candidate batch and update the top ``k`` of the given queries."""
        approx_scores = _compute_approximate_scores(
            self._vectors[query_indices], self._excluded.take(query_indices), candidates
        )
        tolerance = self._slack(query_indices, candidates)
        shortlist = _shortlist_mask(
            approx_scores, self._k, self._scores[query_indices, -1], tolerance
        )
        has_candidates = shortlist.any(axis=1)
        query_indices = query_indices[has_candidates]
        shortlist = shortlist[has_candidates]
        positions, new_scores = _rescore_shortlist(
            self._vectors[query_indices], candidates.vectors, shortlist
        )
        ids = np.hstack([self._ids[query_indices], candidates.ids[positions]])
        scores = np.hstack([self._scores[query_indices], new_scores])
        order = np.lexsort((ids, -_round_scores(scores, self._decimals)))[:, : self._k]
        self._ids[query_indices] = np.take_along_axis(ids, order, axis=1)
        self._scores[query_indices] = np.take_along_axis(scores, order, axis=1)

    def matches(self) -> pa.ListArray:
        """Return each query's matches, omitting empty slots."""
        is_filled = self._scores > -np.inf
        return _build_match_lists(
            is_filled.sum(axis=1), self._ids[is_filled], self._scores[is_filled]
        )

    def _slack(
        self, query_indices: np.ndarray, candidates: CandidateBatch
    ) -> np.ndarray:
        """Return the tolerance within which a lower approximate score may still rank higher."""
        rounding = 0 if self._decimals is None else 10.0**-self._decimals
        return (
            ROUNDING_TOLERANCE * self._lengths[query_indices] * candidates.longest
            + rounding
        )


def _pieces(indices: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else scores.round(decimals)


def _build_match_lists(
    lengths: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.ListArray:
    entries = pa.StructArray.from_arrays([ids, scores], ["id", "score"])
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), entries)


def _compute_approximate_scores(
    queries: np.ndarray, excluded: pa.ListArray, candidates: CandidateBatch
) -> np.ndarray:
    """Score every query against every candidate, accurate up to floating-point error."""
    ids = candidates.ids
    approx_scores = queries @ candidates.vectors.T
    # All candidates tie for a zero vector. Favouring low ids keeps all others off the shortlist.
    approx_scores[~queries.any(axis=1)] = np.arange(len(ids), 0, -1)
    excluded_ids = excluded.flatten().to_numpy()
    positions = np.minimum(np.searchsorted(ids, excluded_ids), len(ids) - 1)
    in_batch = ids[positions] == excluded_ids
    approx_scores[
        excluded.value_parent_indices().to_numpy()[in_batch], positions[in_batch]
    ] = -np.inf
    return approx_scores


def _shortlist_mask(
    approx_scores: np.ndarray, k: int, kth_scores: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that may be in each query's top ``k``."""
    num_queries, num_candidates = approx_scores.shape
    # The k-th largest group maximum is a lower bound on the k-th best score, and far cheaper.
    num_groups = min(4 * k, num_candidates)
    group_maxima = (
        approx_scores[:, num_candidates % num_groups :]
        .reshape(num_queries, -1, num_groups)
        .max(axis=1)
    )
    kth_index = max(num_groups - k, 0)
    threshold = (
        np.maximum(
            np.partition(group_maxima, kth_index, axis=1)[:, kth_index], kth_scores
        )
        - tolerance
    )
    return approx_scores >= np.maximum(threshold, np.finfo(float).min)[:, None]


def _rescore_shortlist(
    queries: np.ndarray, candidates: np.ndarray, shortlist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ``-inf``-padded scores of each query's shortlisted candidates.

    Matrix multiplication may sum identical vectors in different orders. A fixed summation order
    makes them tie exactly.
    """
    row, column = np.divmod(np.flatnonzero(shortlist), len(candidates))
    dot_products = sum(
        left[row] * right[column] for left, right in zip(queries.T, candidates.T)
    )
    lengths = np.bincount(row, minlength=len(queries))
    is_filled = np.arange(lengths.max(initial=0)) < lengths[:, None]
    positions = np.zeros(is_filled.shape, np.intp)
    scores = np.full(is_filled.shape, -np.inf)
    positions[is_filled], scores[is_filled] = column, dot_products
    return positions, scores
