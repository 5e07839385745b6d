"""Test counts and tokenizer fertility against a Python reference, and threshold-based filtering."""

import math
import os
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from tastemill.llm import quality, queries
from tastemill.llm.documents import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    random_text,
    with_clashing_columns,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


@pytest.fixture(scope="module")
def vocabularies():
    return quality.load_public_vocabularies()


def test_edge_case_document_metrics_match_full_text_reference(spark, vocabularies):
    rng = Random(0)
    half_repeated = [f"w{n}" for n in range(15)] * 2 + [f"v{n}" for n in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        " ".join(half_repeated),
        " ".join(half_repeated[:-1]),
        "a a a a",
    ]
    rows = [*enumerate(texts), *[(None, "# $5 <b> a|b")] * 2]
    results = quality.evaluate_quality(
        with_clashing_columns(documents(spark, rows)), vocabularies[:1]
    )
    actual_counts = results.select(*COUNT_COLUMNS, "base_failed").collect()
    assert sorted_rows(actual_counts) == sorted_rows(
        reference_counts(*row) for row in rows
    )

    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    for row in results.collect():
        ids = tokenizer.encode(" ".join(split_words(dict(rows)[row.doc_id])))
        n_tokens, frequencies = max(len(ids), 1), Counter(ids).values()
        entropy = -sum(n / n_tokens * math.log2(n / n_tokens) for n in frequencies)
        entropy += max(len(frequencies) - 1, 0) / (2 * math.log(2) * n_tokens)
        n_fallback = sum(
            tokenizer.is_byte(token) or tokenizer.id_to_piece(token) < " "
            for token in ids
        )
        expected = (row.word_chars / n_tokens, n_fallback / n_tokens, entropy)
        assert [row[name] for name in quality.FERTILITY_METRICS] == pytest.approx(
            expected
        )
        assert not (row.kept and row.base_failed)


def test_applies_thresholds_per_language_or_script(spark, vocabularies):
    rng = Random(1)

    def make_gibberish(alphabet, word_length):
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(200)
        )

    ethiopic = [chr(code) for code in range(0x1200, 0x1248)]
    long_words = "information government development international environment".split()
    clean = [
        (random_text(rng, rng.randint(50, 900), lang), lang)
        for lang in ["en", "de"] * 30
    ]
    clean += [(make_gibberish(ethiopic, 4), None) for _ in range(3)] + [
        (random_text(rng, 200), "rare")
    ]
    # Deliberately corrupted texts, all labelled as English.
    corrupted = {
        "byte_fallback": make_gibberish(ethiopic, 4),
        "short_tokens": make_gibberish("0123456789abcdef", 12),
        "long_tokens": " ".join(
            f"{rng.choice(long_words)} {w}" for w in random_words(rng, 200)
        ),
        "low_entropy": " | ".join(random_words(rng, 400)).replace("|", "the of"),
    }
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*((text, "en") for text in corrupted.values()), *clean]
        )
    ]
    docs = with_clashing_columns(documents(spark, rows, ", lang string"))
    results = quality.evaluate_quality(docs, vocabularies).orderBy("doc_id").collect()
    assert [row.reason for row in results] == [*corrupted, *[None] * len(clean)]
    assert [row.script for row in results[-2:]] == ["Ethiopic", "Latin"]
    filtered = quality.drop_low_quality(docs, vocabularies)
    assert filtered.columns == docs.columns
    assert sorted_rows(
        filtered.select("doc_id", "text", "lang").collect()
    ) == sorted_rows(rows[len(corrupted) :])


def test_empty_input(spark, vocabularies):
    assert quality.evaluate_quality(documents(spark, []), vocabularies).collect() == []


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    results = queries.quality_results(spark, sample_dir)
    actual_counts = results.select(*COUNT_COLUMNS, "base_failed").collect()
    assert sorted_rows(actual_counts) == sorted_rows(
        reference_counts(*row) for row in rows
    )
    labelled = results.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    keep_flags = labelled.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    retention_rates = dict(keep_flags.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.15
