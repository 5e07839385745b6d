"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Items of equal length are interchangeable, so a bin pattern repeats until too few items of one of
its lengths remain. Each pattern is computed once with a repeat count. Runtime and plan size
therefore depend on the capacity and are nearly independent of the number of items.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

from tastemill.llm.kernels.ragged import lengths_to_bounds


def bin_patterns(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern of item lengths and the number of consecutive bins that use it.

    ``histogram[n]`` counts the items of length ``n``, from 0 (always empty) up to the capacity.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        pattern, free_space = _fill_greedily(remaining, capacity)
        smallest = min(pattern)
        pair = (
            _find_best_fit_pair(remaining, free_space + smallest) if free_space else ()
        )
        swapped = sum(pair) > smallest
        if swapped:
            pattern = pattern - Counter([smallest]) + Counter(pair)
            np.subtract.at(remaining, list(pair), 1)
        # Restore a swapped-out item only after counting repeats, as each greedy fill needs it.
        repeats = min(
            int(remaining[length]) // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
        remaining[smallest] += swapped
        yield pattern, 1 + repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> tuple[Counter, int]:
    """Remove the longest items that fit from ``remaining``; return them and the unused space."""
    pattern = Counter()
    while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Find the two items that best fill ``free_space``, breaking ties to conserve short items."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return ()
    return int(longer[totals.argmax()]), int(shorter[totals.argmax()])


class PackingPlan:
    """Assigns each item to a bin, given its length and its rank among items of that length."""

    def __init__(self, histogram: np.ndarray) -> None:
        slots, first_bin = [], 0
        for pattern, num_bins in bin_patterns(histogram):
            offset = 0
            for length, copies in sorted(pattern.items(), reverse=True):
                slots.append((length, first_bin, offset, copies, copies * num_bins))
                offset += length * copies
            first_bin += num_bins
        table = np.array(sorted(slots), np.int64).reshape(-1, 5)
        _, self._first_bin, self._offset, self._copies, item_counts = table.T
        self._slot_starts = lengths_to_bounds(item_counts)
        self._length_starts = lengths_to_bounds(histogram)

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and its offset within that bin. Ranks are zero-based."""
        positions = self._length_starts[lengths] + ranks
        slots = np.searchsorted(self._slot_starts, positions, "right") - 1
        repeat_idx, copy_idx = np.divmod(
            positions - self._slot_starts[slots], self._copies[slots]
        )
        return (
            self._first_bin[slots] + repeat_idx,
            self._offset[slots] + copy_idx * lengths,
        )
