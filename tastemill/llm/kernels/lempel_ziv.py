"""Relative Lempel-Ziv parsing of word sequences against an incrementally built reference."""

from collections.abc import Iterator
from typing import NamedTuple


class Factor(NamedTuple):
    """A span of words that matches the reference, and the source document of the match."""

    start: int
    length: int
    source: int


class ReferenceIndex:
    """A block of reference text, indexed by its n-grams of ``min_words`` words."""

    def __init__(self, min_words: int) -> None:
        self._width = min_words
        self._words: list[bytes | None] = []
        self._sources: list[int] = []
        self._index: dict[tuple[bytes, ...], int] = {}

    def add(self, words: list[bytes], source: int) -> None:
        """Append a document segment to the reference. Factors never cross segment boundaries."""
        ngrams = zip(*(words[offset:] for offset in range(self._width)), strict=False)
        for position, ngram in enumerate(ngrams, len(self._words)):
            self._index.setdefault(ngram, position)
        self._words += [*words, None]
        self._sources += [source] * (len(words) + 1)

    def parse(self, words: list[bytes]) -> Iterator[Factor]:
        """Yield maximally extended factors of at least ``min_words`` words, from left to right.

        A plain greedy parse resumes at the end of a factor, so it misses matches that start
        inside it. This parse resumes at the first n-gram that crosses the factor's end, so the
        factors cover every n-gram found in the reference.
        """
        reference, start = self._words, 0
        while start + self._width <= len(words):
            position = self._index.get(tuple(words[start : start + self._width]))
            if position is None:
                start += 1
                continue
            length = self._width
            max_length = len(words) - start
            while (
                length < max_length
                and words[start + length] == reference[position + length]
            ):
                length += 1
            yield Factor(start, length, self._sources[position])
            start += length - self._width + 1

    def novel(self, num_words: int, factors: list[Factor]) -> Iterator[tuple[int, int]]:
        """Yield the ranges, within ``num_words`` parsed words, whose n-grams no factor covers."""
        start = 0
        for factor in factors:
            if factor.start > start:
                yield start, factor.start + self._width - 1
            start = factor.start + factor.length - self._width + 1
        if start + self._width <= num_words:
            yield start, num_words
