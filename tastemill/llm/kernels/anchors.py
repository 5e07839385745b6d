"""Anchor fingerprints: a few hashes per text, chosen so identical word windows share an anchor.

A window's anchor is the minimum hash of its n-grams (winnowing; Schleimer et al., 2003).
Adjacent windows usually have the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tastemill.llm.kernels.ragged import run_bounds, sliding_windows
from tastemill.llm.kernels.words import HASH_MULTIPLIER, EncodedWords


class AnchorRuns(NamedTuple):
    """Runs of adjacent windows sharing an anchor, with text index and first and last start."""

    anchors: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def anchor_runs(words: EncodedWords, window_words: int) -> AnchorRuns:
    """Compute the anchor runs over all windows of ``window_words`` words, in text order."""
    starts, text_indices = sliding_windows(words.bounds, window_words)
    if not len(starts):
        return AnchorRuns(np.empty(0, np.uint64), text_indices, starts, starts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    ngram_size = (window_words + 1) // 2
    hashes = word_hashes
    for offset in range(1, ngram_size):
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    for _ in range(window_words - ngram_size):
        hashes = np.minimum(hashes[:-1], hashes[1:])
    anchors = hashes[starts]
    bounds = run_bounds(anchors, text_indices)
    first, last = bounds[:-1], bounds[1:] - 1
    return AnchorRuns(anchors[first], text_indices[first], starts[first], starts[last])
