"""Dictionary encoding and caching of words, so each distinct word in a batch is processed once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.ragged import lengths_to_bounds, run_bounds, sums

BATCH_BYTES = 2 * 2**20
CACHE_BYTES = 32 * 2**20
SLOT_BITS = 22
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``BATCH_BYTES`` of the non-null ``column``."""
    byte_offsets = lengths_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
    slice_bounds = run_bounds(byte_offsets // BATCH_BYTES)
    for start, end in zip(slice_bounds[:-1], slice_bounds[1:], strict=True):
        yield batch[start:end]


class EncodedWords:
    """The flattened words of all texts, dictionary-encoded as ``codes`` into ``distinct``.

    The words of text ``i`` are ``codes[bounds[i] : bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self._all = word_lists.flatten()
        encoded = self._all.dictionary_encode()
        self.distinct: pa.StringArray = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy()
        )
        self.bounds: np.ndarray = lengths_to_bounds(self.counts)

    def totals(self, values_by_code: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per distinct word."""
        return sums(values_by_code[self.codes], self.bounds)

    def expand(self, lists_by_code: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list and return the flattened elements with per-text bounds."""
        lists = lists_by_code.take(self.codes)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[self.bounds].astype(
            np.int64
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return each word range as space-joined UTF-8 bytes. Ranges must be non-empty."""
        suffixed = pc.binary_join_element_wise(self._all.cast(pa.binary()), b"", b" ")
        offsets = lengths_to_bounds(pc.binary_length(suffixed).to_numpy())
        data = suffixed.buffers()[2].to_pybytes() if len(suffixed) else b""
        slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        return map(data.__getitem__, slices)


class WordCache:
    """Memoises a vectorised function of distinct words, caching up to ``CACHE_BYTES``.

    Each hash slot points to the row of the last word stored in it. Lookups compare against that
    word, so a hash collision causes a cache miss but never an incorrect result.
    """

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]) -> None:
        self._compute = compute
        self._rows = np.zeros(2**SLOT_BITS, np.int32)
        self._words = pa.array(["a"])
        self._values = compute(self._words)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        words = words.cast(pa.string())
        slots = _hash_to_slots(words)
        rows = np.minimum(self._rows[slots], len(self._words) - 1)
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        misses = words.filter(is_miss)
        self._rows[slots[is_miss]] = rows[is_miss] = len(self._words) + np.arange(
            len(misses)
        )
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        self._words = pa.concat_arrays([self._words, misses])
        values = self._values.take(rows)
        used_bytes = self._words.nbytes + self._values.nbytes
        if used_bytes > CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            num_retained = len(self._words) * CACHE_BYTES * 3 // (used_bytes * 4) + 1
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return values


def _hash_to_slots(words: pa.StringArray) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first, middle and last 8 bytes."""
    padded = pc.binary_join_element_wise(words.cast(pa.binary()), b"", bytes(8))
    bounds = lengths_to_bounds(pc.binary_length(padded).to_numpy())
    uint64_view = np.ndarray(
        max(bounds[-1] - 7, 0), np.uint64, padded.buffers()[2], strides=1
    )
    hashes = np.diff(bounds).astype(np.uint64)
    last_offset = np.maximum(np.diff(bounds) - 16, 0)
    for offset in (0, last_offset // 2, last_offset):
        hashes = (
            hashes ^ hashes >> 29 ^ uint64_view[bounds[:-1] + offset]
        ) * HASH_MULTIPLIER
    return (hashes >> (64 - SLOT_BITS)).astype(np.intp)
