"""Approximate matching of benchmark items in sequences of word symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit for that step and symbol decides whether to advance.
Two walks misaligned by an edit soon resynchronize, so a small edit distance gives a small Hamming
distance. Sampling a few steps then gives an LSH key that similar sequences are likely to share
(Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd

from tastemill.llm.kernels.ragged import lengths_to_bounds, concat_ranges

# Symbol 0 is unused because its random bit would be the same at every step.
UNKNOWN, PADDING, FIRST_SYMBOL = 1, 2, 3
STEPS_PER_KEY = 5
KEYS_PER_WALK = 16
MAX_WALKS = 128
MIN_HORIZON = 32
CALIBRATION_TRIALS = 1000
WINDOW_BATCH_SIZE = 2048
# Walks misaligned by edits rarely agree beyond this many symbols, so longer items are embedded in
# equal parts. By the pigeonhole principle, some part has at most the average number of edits.
MAX_WIDTH = 128
# Items share a window size if their lengths are within this factor of the shortest one.
SIZE_RATIO = 1.125
UINT64_MIDPOINT = np.uint64(2**63)


class Match(NamedTuple):
    """The span of a text, in symbol offsets, that best matches an item."""

    text: int
    item: int
    edits: int
    start: int
    end: int


class RandomWalks:
    """Random walks over fixed-width windows, each with its own sampled steps."""

    def __init__(self, width: int, count: int, seed: int) -> None:
        self.width, self.count = width, count
        rng = np.random.default_rng([seed, width])
        # A walk averages two steps per symbol, so most stop before the end of the window.
        num_steps = max(7 * width // 4, 2)
        shape = (MAX_WALKS, KEYS_PER_WALK, STEPS_PER_KEY)
        self._coins = (
            rng.integers(2**64, size=(MAX_WALKS, num_steps), dtype=np.uint64) | 1
        )
        # Walks diverge as edits accumulate, so keys sample from progressively longer prefixes.
        horizons = np.geomspace(
            min(MIN_HORIZON, num_steps), num_steps, KEYS_PER_WALK
        ).round()
        self._samples = rng.integers(horizons.astype(int)[:, None], size=shape)
        self._weights = rng.integers(2**64, size=shape, dtype=np.uint64) | 1

    def embeddings(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hashed symbols emitted by each walk, with shape (steps, windows)."""
        padded = np.column_stack([windows, np.full(len(windows), PADDING)]).astype(
            np.uint64
        )
        symbol_hashes = pd.util.hash_array(padded.ravel())
        starts = np.arange(len(windows)) * (self.width + 1)
        ends = starts + self.width
        for multipliers in self._coins[: self.count]:
            positions = starts
            embedding = np.empty((len(multipliers), len(windows)), np.uint64)
            for step, multiplier in enumerate(multipliers):
                embedding[step] = symbol_hashes.take(positions)
                positions = np.minimum(
                    positions + (embedding[step] * multiplier >= UINT64_MIDPOINT), ends
                )
            yield embedding

    def keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the LSH keys of each walk, with shape (samples, windows)."""
        for walk, embedding in enumerate(self.embeddings(windows)):
            yield np.einsum(
                "ksw,ks->kw", embedding[self._samples[walk]], self._weights[walk]
            )


class _SizeClass:
    """LSH tables for the items, and parts of long items, that share a window size."""

    def __init__(
        self, items: dict[int, np.ndarray], edit_ratio: float, recall: float, seed: int
    ) -> None:
        lengths = [len(item) for item in items.values()]
        self.width = min(lengths)
        self.longest = max(lengths)
        self.pairs = np.unique(
            np.concatenate([_pairs(item) for item in items.values()])
        )
        # An edit destroys at most two bigrams (the q-gram lemma).
        self.min_known_pairs = min(
            n - 1 - 2 * allowed_edits(n, edit_ratio) for n in lengths
        )
        windows = np.array([item[: self.width] for item in items.values()])
        num_walks = _estimate_num_walks(
            list(items.values()), self.width, edit_ratio, recall, seed
        )
        self._walks = RandomWalks(self.width, num_walks, seed)
        keys = np.concatenate(list(self._walks.keys(windows))).ravel()
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._bounds = lengths_to_bounds(counts)
        self._items = np.array(list(items), np.int32)[np.argsort(keys) % len(items)]

    def possible_starts(self, bigram_positions: np.ndarray, count: int) -> np.ndarray:
        """Return the offsets in ``count`` symbols followed by enough item bigrams for a match."""
        prefix_sums = lengths_to_bounds(
            np.bincount(bigram_positions, minlength=count + self.longest)
        )
        bigram_counts = prefix_sums[self.longest - 1 :][:count] - prefix_sums[:count]
        return np.flatnonzero(bigram_counts >= self.min_known_pairs)

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window index, item index) pairs that share an LSH key.

        Windows are deduplicated before embedding, since repetitive text has few distinct ones.
        """
        _, first_indices, inverse = np.unique(
            _row_bytes(windows), return_index=True, return_inverse=True
        )
        window_indices, item_indices = self._collide(windows[first_indices])
        counts = np.bincount(window_indices, minlength=len(first_indices))
        pair_indices = concat_ranges(
            lengths_to_bounds(counts)[inverse], counts[inverse]
        )
        return (
            np.arange(len(windows)).repeat(counts[inverse]),
            item_indices[pair_indices],
        )

    def _collide(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = []
        for keys in self._walks.keys(windows):
            buckets = self._keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(buckets >= 0)
            bucket_starts = self._bounds[buckets[hits]]
            counts = self._bounds[buckets[hits] + 1] - bucket_starts
            window_indices = (hits % len(windows)).repeat(counts)
            pairs.append(
                np.unique(
                    window_indices << 32
                    | self._items[concat_ranges(bucket_starts, counts)]
                )
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)


class ItemIndex:
    """Index for matching ``items`` (non-empty arrays) within ``edit_ratio`` edits per symbol."""

    def __init__(
        self, items: Sequence[np.ndarray], edit_ratio: float, recall: float, seed: int
    ) -> None:
        self._items = [item.tolist() for item in items]
        self._ratio = edit_ratio
        part_spans = [
            (i, *span)
            for i, item in enumerate(items)
            for span in _split_ranges(len(item))
        ]
        parts = [items[i][start:end] for i, start, end in part_spans]
        self._part_items, self._part_starts, _ = np.array(part_spans).T
        self._lead = allowed_edits(max(map(len, parts)), edit_ratio)
        parts_by_width, width = defaultdict(dict), 0
        for part_idx in sorted(range(len(parts)), key=lambda i: len(parts[i])):
            if len(parts[part_idx]) > width * SIZE_RATIO:
                width = len(parts[part_idx])
            parts_by_width[width][part_idx] = parts[part_idx]
        self._classes = [
            _SizeClass(group, edit_ratio, recall, seed)
            for group in parts_by_width.values()
        ]
        self._pairs = pd.Index(
            np.unique(
                np.concatenate([size_class.pairs for size_class in self._classes])
            )
        )
        self._in_class = [
            self._pairs.isin(size_class.pairs) for size_class in self._classes
        ]

    def search(self, symbols: np.ndarray, bounds: np.ndarray) -> list[Match]:
        """Return the closest span for each matching text and item. Ties go to the earliest."""
        best_matches: dict[tuple[int, int], Match] = {}
        for text_idx, item_idx, start, end in self._regions(symbols, bounds):
            item = self._items[item_idx]
            current_best = best_matches.get((text_idx, item_idx))
            max_edits = (
                current_best.edits - 1
                if current_best
                else allowed_edits(len(item), self._ratio)
            )
            if max_edits < 0:
                continue
            region = symbols[start:end].tolist()
            edits, match_end = find_best_match_end(item, region)
            if edits <= max_edits:
                _, length = find_best_match_end(item[::-1], region[:match_end][::-1])
                match_end += start - int(bounds[text_idx])
                best_matches[text_idx, item_idx] = Match(
                    text_idx, item_idx, edits, match_end - length, match_end
                )
        return list(best_matches.values())

    def _regions(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield [text, item, start, end] regions around LSH collisions, merging any overlaps."""
        region = None
        for text_idx, item_idx, start in sorted(self._collisions(symbols, bounds)):
            item_length = len(self._items[item_idx])
            low = max(start - item_length // 2, int(bounds[text_idx]))
            high = max(min(start + 2 * item_length, int(bounds[text_idx + 1])), low)
            if region and region[:2] == [text_idx, item_idx] and low <= region[3]:
                region[3] = high
                continue
            if region:
                yield region
            region = [text_idx, item_idx, low, high]
        if region:
            yield region

    def _collisions(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield [text, item, approximate start] for each LSH collision of a window with an item.

        All windows are embedded except those that provably match no item. Each text is left-padded
        so that a window can still align with an item whose leading words were truncated.
        """
        symbols = np.insert(symbols, bounds[:-1].repeat(self._lead), UNKNOWN)
        bounds = bounds + self._lead * np.arange(len(bounds))
        bigram_positions = np.flatnonzero(
            (symbols[:-1] != UNKNOWN) & (symbols[1:] != UNKNOWN)
        )
        bigram_ids = self._pairs.get_indexer(_pairs(symbols)[bigram_positions])
        bigram_positions = bigram_positions[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]
        for size_class, in_class in zip(self._classes, self._in_class, strict=True):
            candidate_starts = size_class.possible_starts(
                bigram_positions[in_class[bigram_ids]], len(symbols)
            )
            for offset in range(0, len(candidate_starts), WINDOW_BATCH_SIZE):
                starts = candidate_starts[offset : offset + WINDOW_BATCH_SIZE]
                text_indices = np.searchsorted(bounds, starts, "right") - 1
                positions = starts[:, None] + np.arange(size_class.width)
                in_bounds = positions < bounds[text_indices + 1, None]
                windows = np.where(
                    in_bounds, symbols.take(positions, mode="clip"), PADDING
                )
                rows, parts = size_class.candidates(windows)
                starts = (starts - self._lead * (text_indices + 1))[
                    rows
                ] - self._part_starts[parts]
                yield from np.column_stack(
                    [text_indices[rows], self._part_items[parts], starts]
                ).tolist()


def allowed_edits(length: int, edit_ratio: float) -> int:
    """Return the maximum edit distance at which an item of this length still matches."""
    return int(length * edit_ratio + 1e-9)


def find_best_match_end(item: list[int], region: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``item`` in ``region``.

    Each column of the distance matrix is stored as bit vectors of +1 and -1 deltas (Myers, 1999).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(item)) - 1
    top_bit = len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = distance, 0
    for end, symbol in enumerate(region, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> top_bit) - (horiz_neg >> top_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1
        if distance < best[0]:
            best = distance, end
    return best


def _split_ranges(length: int) -> Iterator[tuple[int, int]]:
    """Split ``length`` evenly into the fewest (start, end) ranges of at most ``MAX_WIDTH``."""
    num_parts = ceil(length / MAX_WIDTH)
    return pairwise(length * i // num_parts for i in range(num_parts + 1))


def _row_bytes(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"V{rows[0].nbytes}")[:, 0]


def _pairs(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1].astype(np.int64) << 32 | symbols[1:]


def _estimate_num_walks(
    items: list[np.ndarray], width: int, edit_ratio: float, recall: float, seed: int
) -> int:
    """Estimate the walks needed to reach ``recall`` by simulating the maximum random edits."""
    rng = np.random.default_rng([seed, width, CALIBRATION_TRIALS])
    originals, edited = [], []
    for item in (
        items[i].tolist() for i in rng.integers(len(items), size=CALIBRATION_TRIALS)
    ):
        originals.append(item[:width])
        for operation_draw, position_draw in rng.random(
            (allowed_edits(len(item), edit_ratio), 2)
        ).tolist():
            num_deleted, num_inserted = [(1, 1), (1, 0), (0, 1)][
                int(3 * operation_draw)
            ]
            position = int(position_draw * len(item))
            item[position : position + num_deleted] = [UNKNOWN] * num_inserted
        edited.append([*item, *[UNKNOWN] * width][:width])
    collided = np.zeros(CALIBRATION_TRIALS, bool)
    walks = RandomWalks(width, MAX_WALKS, seed)
    for num_walks, keys in enumerate(walks.keys(np.array(originals + edited)), 1):
        collided |= (keys[:, :CALIBRATION_TRIALS] == keys[:, CALIBRATION_TRIALS:]).any(
            axis=0
        )
        if collided.mean() >= recall:
            return num_walks
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {edit_ratio} edits a word"
    )
