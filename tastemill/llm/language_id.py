"""Language identification with segmentation-marginalised unigram models.

All languages share one public vocabulary, and each has its own piece probabilities. A text's
likelihood under a language is the sum over all its segmentations, computed with the forward
algorithm. Pieces never span words, so the likelihood factorises over words and each distinct
word is scored once. The probabilities are trained by expectation-maximisation (EM), with Spark
aggregating the expected piece counts in each iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import DOCUMENT_KEY, select_keyed_texts
from tastemill.llm.kernels.lattice import PieceTrie, build_word_lattices
from tastemill.llm.kernels.words import WordCache, EncodedWords
from tastemill.llm.tasks import WorkerLocal, map_texts
from tastemill.llm.vocabularies import Vocabulary
from tastemill.sources.workspace import scratch_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DOCUMENTS_PER_LANGUAGE = 5000
ITERATIONS = 3
# The fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models: ``log_probabilities`` has a row per ``trie`` piece, a column per language."""

    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray


def train(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int | None = DOCUMENTS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Languages with more than ``documents_per_language`` documents are hash-sampled down to about
    that many; ``None`` disables sampling. Rows are not deduplicated. To bound the model size, more
    than ``MAX_LANGUAGES`` labels raise ``ValueError``. With no labelled text, the model is empty.
    """
    labelled_df = select_keyed_texts(docs, lang=F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    trie = PieceTrie(vocabulary.pieces())
    model = LanguageModel(
        languages, trie, _to_log_probabilities(np.ones((trie.size, len(languages))))
    )
    if not languages:
        return model
    language_id = F.array_position(F.lit(languages), F.col("lang")) - 1
    labelled_df = labelled_df.withColumn("language", language_id)
    if documents_per_language is not None:
        doc_count = F.lit([doc_counts[name] for name in languages])[F.col("language")]
        labelled_df = labelled_df.filter(
            F.pmod(F.xxhash64(*DOCUMENT_KEY), doc_count) < documents_per_language
        )
    word_counts_df = (
        map_texts(labelled_df, _count_words, "language long, word string, count long")
        .groupBy("word", "language")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_table(word_counts_df) as word_counts_df:
        for _ in range(iterations):
            model = _run_em_step(model, word_counts_df)
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, most likely language (``lang_pred``) and ``score``.

    The score is the language's posterior probability given the whole text, under a uniform prior.
    Ties are broken alphabetically. Null texts and texts without letters are labelled ``und`` with
    a score of 0, as are all texts if the model has no languages.

    The output has one row per input row, regardless of ID. Predictions depend only on the text,
    and empty input produces empty output.
    """
    scorer = WorkerLocal(
        docs.sparkSession, lambda: WordCache(partial(_score_words, model))
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)

    def classify(batch: pa.RecordBatch) -> dict:
        predicted_ids = np.full(len(batch), num_languages)
        scores = np.zeros(len(batch))
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        if num_languages and has_letter.any():
            words = EncodedWords(batch["text"].filter(has_letter))
            word_scores = (
                scorer.get()(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, num_languages)
            )
            log_likelihoods = np.array(
                [words.totals(column) for column in word_scores.T]
            )
            predicted_ids[has_letter] = log_likelihoods.argmax(axis=0)
            scores[has_letter] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        return {"lang_pred": labels.take(predicted_ids), "score": scores}

    texts_df = select_keyed_texts(docs).selectExpr(
        "doc_id", "text", r"text RLIKE '\\p{L}' AS has_letter"
    )
    return map_texts(texts_df, classify, "doc_id long, lang_pred string, score double")


def _count_words(batch: pa.RecordBatch) -> dict:
    words = EncodedWords(batch["text"])
    language_ids = batch["language"].to_numpy().repeat(words.counts)
    pair_keys = words.codes.astype(np.int64) * MAX_LANGUAGES + language_ids
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    codes, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
    return {
        "language": language_ids,
        "word": words.distinct.take(codes),
        "count": counts,
    }


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Re-estimate each language's piece probabilities from its expected piece counts."""
    worker_model = WorkerLocal(word_counts_df.sparkSession, lambda: model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = worker_model.get().trie
        log_probabilities = worker_model.get().log_probabilities
        totals = np.zeros(log_probabilities.shape)
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_id))
                for word_indices, lattice in build_word_lattices(
                    trie, language_batch["word"]
                ):
                    run_counts = language_batch["count"].to_numpy()[word_indices]
                    totals[:, language_id] += lattice.expected_counts(
                        log_probabilities[:, language_id], run_counts
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.flat[flat_indices]}
        )

    totals_df = (
        word_counts_df.mapInArrow(compute_expected_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    worker_model.release()
    expected_counts = np.zeros(model.log_probabilities.shape)
    expected_counts.flat[flat_indices] = sums
    return LanguageModel(
        model.languages, model.trie, _to_log_probabilities(expected_counts)
    )


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(
        counts
    )
    return np.log(probabilities).astype(np.float32)


def _score_words(model: LanguageModel, words: pa.StringArray) -> pa.FixedSizeListArray:
    scores = np.zeros((len(words), len(model.languages)))
    for word_indices, lattice in build_word_lattices(model.trie, words):
        np.add.at(
            scores, word_indices, lattice.log_likelihoods(model.log_probabilities)
        )
    return pa.FixedSizeListArray.from_arrays(
        scores.astype(np.float32).ravel(), scores.shape[1]
    )
