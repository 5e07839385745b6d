"""Test the lattice against brute-force segmentation, and model accuracy on held-out documents."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import language_id, queries
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.lattice import PieceTrie, build_word_lattices
from tastemill.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

PIECES = [*(bytes([byte]) for byte in range(256)), b""]
PIECES += [b" a", b"ab", b"aba", b"babab", "é".encode()]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if piece and data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.LANGUAGE_VOCABULARY)


def test_likelihoods_and_expected_counts_match_brute_force():
    words = ["ababababa", "é", "x", "abéab", "babab"]
    frequencies = np.array([1, 5, 2, 3, 7])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    ((_, lattice),) = build_word_lattices(PieceTrie(PIECES), pa.array(words))
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, frequencies, strict=True):
        paths = list(segmentations(f" {word}".encode()))
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(paths, path_probs[:, 0], strict=True):
            np.add.at(counts, path, weight * path_prob / likelihoods[-1][0])
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), frequencies
    ) == pytest.approx(counts)


def test_handles_edge_case_documents(spark, vocabulary):
    rng = Random(0)
    labelled = [
        (n, random_text(rng, 60, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    labelled += [
        (None, None, "xx"),
        (1, "123 !", "yy"),
        (2, random_text(rng, 50), None),
    ]
    docs = with_clashing_columns(documents(spark, labelled, ", lang string"))
    model = language_id.train(docs, vocabulary, documents_per_language=20)
    assert model.languages == ["de", "en", "fr"]
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(1)

    cases = [(random_text(rng, 6, lang), lang) for lang in [*SYLLABLES] * 20]
    cases += [(None, "und"), ("", "und"), (" 12 + 3 😀\n", "und"), cases[0]]
    cases += [(f"{random_text(rng, 500)} {random_text(rng, 50_000, 'de')}", "de")]
    cases += [(random_text(rng, 40_000, "fr").replace(" ", ""), "fr")]
    rows = [(n // 2, text, "en") for n, (text, _) in enumerate(cases)]
    held_out = documents(spark, rows, ", lang string")
    predictions = language_id.predict(with_clashing_columns(held_out), model).collect()
    expected = [(n // 2, lang) for n, (_, lang) in enumerate(cases)]
    assert sorted_rows(row[:2] for row in predictions) == sorted_rows(expected)
    assert all(
        (row.lang_pred != "und") == (1 / 3 < row.score <= 1) for row in predictions
    )
    assert language_id.predict(held_out.limit(0), model).collect() == []


def test_training_likelihood_increases_each_iteration(spark, vocabulary):
    counts = Counter(random_text(Random(1), 500).split())
    docs = documents(spark, [(1, " ".join(counts.elements()), "en")], ", lang string")
    likelihoods = []
    for iterations in range(3):
        model = language_id.train(docs, vocabulary, None, iterations)
        ((_, lattice),) = build_word_lattices(model.trie, pa.array(list(counts)))
        word_log_likelihoods = lattice.log_likelihoods(model.log_probabilities)[:, 0]
        likelihoods.append(word_log_likelihoods @ list(counts.values()))
    assert likelihoods[0] < likelihoods[1] < likelihoods[2]


def test_predicts_first_language_on_tie_and_undetermined_without_labels(
    spark, vocabulary
):
    docs = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], ", lang string"
    )
    tied = language_id.predict(
        docs, language_id.train(docs, vocabulary, iterations=1)
    ).first()
    assert tied.lang_pred == "a" and math.isclose(tied.score, 0.5)
    undetermined = language_id.predict(
        docs, language_id.train(docs.limit(0), vocabulary)
    ).first()
    assert (undetermined.lang_pred, undetermined.score) == ("und", 0)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(
        read_corpus_table(spark, sample_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
