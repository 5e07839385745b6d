"""Text statistics, script detection and tokenizer fertility metrics for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.ragged import parent_indices, sums, sliding_windows
from tastemill.llm.kernels.words import WordCache, EncodedWords
from tastemill.llm.vocabularies import Vocabulary

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
# The Unicode scripts to detect, in descending order of frequency on the web.
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Han",
        "Hiragana",
        "Katakana",
        "Arabic",
        "Hangul",
        "Greek",
        "Thai",
    ),
    *(
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
        "Georgian",
        "Armenian",
        "Ethiopic",
    ),
)


def base_counts(words: EncodedWords) -> dict[str, np.ndarray]:
    """Count the words, word code points, symbols and words in repeated n-grams of each text."""
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }


def _count_repeated_ngram_words(words: EncodedWords) -> np.ndarray:
    """Count words in repeated n-grams: group by text, then refine per word, dropping singletons."""
    starts, group_ids = sliding_windows(words.bounds, REPEAT_NGRAM_SIZE)
    for offset in range(REPEAT_NGRAM_SIZE):
        group_keys = group_ids * len(words.distinct) + words.codes[starts + offset]
        group_ids = (
            pa.array(group_keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return sums(covered, words.bounds)


def detect_dominant_scripts(words: EncodedWords) -> pa.StringArray:
    """Return each text's dominant Unicode script, weighted by word length, or ``Other``."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    chars_by_script = np.zeros((len(SCRIPTS) + 1, len(words.counts)), np.int64)
    unassigned = np.arange(len(words.distinct))
    for script_index, pattern in [
        *enumerate((rf"\p{{{name}}}" for name in SCRIPTS), 1),
        (0, r"\pL"),
    ]:
        matched = pc.match_substring_regex(words.distinct.take(unassigned), pattern)
        matched = matched.to_numpy(zero_copy_only=False)
        if matched.any():
            matched_lengths = np.zeros_like(lengths)
            matched_lengths[unassigned[matched]] = lengths[unassigned[matched]]
            chars_by_script[script_index], unassigned = (
                words.totals(matched_lengths),
                unassigned[~matched],
            )
    return pa.array(["Other", *SCRIPTS]).take(chars_by_script.argmax(axis=0))


class FertilityMeter:
    """Computes per-text tokenizer fertility metrics for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = WordCache(vocabulary.word_encoder())
        self._is_fallback = np.array(
            [_is_fallback(piece) for piece in vocabulary.pieces()]
        )

    def measure(self, words: EncodedWords, char_counts: np.ndarray) -> np.ndarray:
        """Return rows of chars per token, byte-fallback rate and entropy in bits; 0 if no tokens.

        The entropy uses the Miller-Madow correction, as it is otherwise biased low for short texts.
        """
        token_ids, bounds = words.expand(self._encode(words.distinct))
        num_tokens = np.maximum(np.diff(bounds), 1)
        vocab_size = len(self._is_fallback)
        pair_keys, counts = np.unique(
            parent_indices(bounds) * vocab_size + token_ids, return_counts=True
        )
        text_indices = pair_keys // vocab_size
        probabilities = counts / num_tokens[text_indices]
        entropy = np.bincount(
            text_indices, -probabilities * np.log2(probabilities), len(num_tokens)
        )
        num_distinct = np.maximum(
            np.bincount(text_indices, minlength=len(num_tokens)), 1
        )
        entropy = entropy + (num_distinct - 1) / (2 * np.log(2) * num_tokens)
        fallback_counts = sums(self._is_fallback[token_ids], bounds)
        return np.array(
            [char_counts / num_tokens, fallback_counts / num_tokens, entropy]
        )


def _is_fallback(piece: bytes) -> bool:
    """Return whether a token is a byte fallback: a partial character or a lone control code."""
    text = piece.decode(errors="ignore")
    return text.encode() != piece or (len(piece) == 1 and not text.isprintable())
