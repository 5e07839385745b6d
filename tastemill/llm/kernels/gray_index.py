"""A hierarchical index of 64-bit codes in Gray order, for Hamming distance search.

Adjacent codes in Gray order share most of their leading bits. Each node groups a few adjacent
children and stores their common bits as a mask and a pattern; those bits are not compared again
in its subtree (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).
"""

from collections.abc import Iterable, Iterator

import numpy as np

FAN_OUT = 4
MAX_FRONTIER = 2**16


class GrayIndex:
    """Search tree over one or more codes. Correct for any order, but prunes well in Gray order."""

    def __init__(self, codes: np.ndarray) -> None:
        masks, patterns = ~np.zeros_like(codes), codes
        levels = []
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), FAN_OUT)
            set_in_any = np.bitwise_or.reduceat(patterns, starts)
            set_in_all = np.bitwise_and.reduceat(patterns, starts)
            common_masks = np.bitwise_and.reduceat(masks, starts) & ~(
                set_in_any ^ set_in_all
            )
            levels.append(
                (masks & ~common_masks.repeat(FAN_OUT)[: len(masks)], patterns)
            )
            masks, patterns = common_masks, patterns[starts]
        self._levels = [(masks, patterns), *reversed(levels)]

    def search(
        self,
        queries: np.ndarray,
        index_limits: np.ndarray,
        max_distance: int,
        match_mask: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, code indices) for pairs within ``max_distance``.

        A code matches only if its index is below the query's entry in ``index_limits`` and it equals
        the query on the bits in ``match_mask``. Distance accumulates during traversal, and a subtree
        is pruned as soon as its distance exceeds ``max_distance``.
        """
        query_indices = np.flatnonzero(index_limits)
        stack = [
            (
                0,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(query_indices), np.uint8),
            )
        ]
        while stack:
            depth, query_indices, nodes, distances = stack.pop()
            masks, patterns = self._levels[depth]
            diff_bits = (queries[query_indices] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (
                diff_bits & np.uint64(match_mask) == 0
            )
            query_indices = query_indices[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            levels_below = len(self._levels) - 1 - depth
            if not levels_below:
                yield query_indices, nodes
                continue
            children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
            in_range = (
                children * FAN_OUT ** (levels_below - 1)
                < index_limits[query_indices, None]
            )
            parents = np.nonzero(in_range)[0]
            children = children[in_range]
            for start in range(0, len(parents), MAX_FRONTIER):
                batch = slice(start, start + MAX_FRONTIER)
                batch_parents = parents[batch]
                stack.append(
                    (
                        depth + 1,
                        query_indices[batch_parents],
                        children[batch],
                        distances[batch_parents],
                    )
                )


def connected_components(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the lowest node index in its component, without storing the edges."""
    roots = np.arange(num_nodes)
    for left, right in edges:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots
