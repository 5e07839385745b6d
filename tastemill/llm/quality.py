"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on prose, so the way they tokenize a text indicates how closely it
resembles prose. Noise produces many short tokens, broken encodings fall back to raw bytes, and spam
uses few distinct tokens. Typical values vary by language, so each language or script gets its own
thresholds, based on its corpus-wide medians.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    KEY_SCHEMA,
    WORD_PATTERN,
    select_keyed_texts,
    exclude_by_key,
)
from tastemill.llm.kernels.text_measures import (
    FertilityMeter,
    base_counts,
    detect_dominant_scripts,
)
from tastemill.llm.kernels.words import EncodedWords
from tastemill.llm.tasks import WorkerLocal, map_texts
from tastemill.llm.vocabularies import Vocabulary
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.sources.workspace import checkpoint

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
METRICS_SCHEMA = (
    f"{KEY_SCHEMA}, lang string, script string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule limits and a document's allowed deviation from its group's medians."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Distance from the median to each threshold, in interquartile ranges.
    spreads: float = 2.0
    # Minimum margins for low-variance groups, as fractions of the median (of tokens for fallback).
    short_token_margin: float = 0.14
    long_token_margin: float = 0.35
    entropy_margin: float = 0.09
    fallback_margin: float = 0.1
    # Languages with fewer documents passing the base rule fall back to script thresholds.
    min_language_documents: int = 10


def load_public_vocabularies(directory: str | None = None) -> list[Vocabulary]:
    """Load two multilingual vocabularies so that coverage gaps in one do not decide the result."""
    return [Vocabulary.read(name, directory) for name in VOCABULARY_FILES]


def measure(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Compute the ``METRICS_SCHEMA`` columns for each document in a single pass over the texts.

    * ``word_chars``: code points in words. ``n_symbols``: occurrences of any of ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in trigrams that occur more than once in the text.
    * ``FERTILITY_METRICS``: means across vocabularies, computed on words without whitespace.
    """
    meters = WorkerLocal(
        docs.sparkSession, lambda: [FertilityMeter(vocab) for vocab in vocabularies]
    )

    def compute_metrics(batch: pa.RecordBatch) -> dict:
        words = EncodedWords(batch["text"])
        counts = base_counts(words)
        means = np.mean(
            [meter.measure(words, counts["word_chars"]) for meter in meters.get()], 0
        )
        return {
            "script": detect_dominant_scripts(words),
            **counts,
            **dict(zip(FERTILITY_METRICS, means, strict=True)),
        }

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = (
        select_keyed_texts(docs, lang=_language(docs))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines")))
        .drop("lines")
    )
    metrics = checkpoint(map_texts(texts, compute_metrics, METRICS_SCHEMA))
    meters.release()
    return metrics


def fit_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the thresholds (``band``) per ``kind`` (``lang`` or ``script``) and ``name``.

    Quartiles use all documents that pass the base rule. Values are rounded first so that each
    group's aggregation state stays a small histogram, regardless of its document count.
    """
    groups = F.expr("stack(2, 'lang', lang, 'script', script) AS (kind, name)")

    def compute_threshold(
        metric: str,
        sign: int,
        relative_margin: float = 0.0,
        absolute_margin: float = 0.0,
    ) -> Column:
        quartiles = F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        median = quartiles[1]
        iqr = quartiles[2] - quartiles[0]
        return median + sign * F.greatest(
            iqr * rules.spreads, median * relative_margin + absolute_margin
        )

    thresholds = F.struct(
        compute_threshold("chars_per_token", -1, rules.short_token_margin).alias(
            "min_chars_per_token"
        ),
        compute_threshold("chars_per_token", +1, rules.long_token_margin).alias(
            "max_chars_per_token"
        ),
        compute_threshold(
            "fallback_share", +1, absolute_margin=rules.fallback_margin
        ).alias("max_fallback_share"),
        compute_threshold("token_entropy", -1, rules.entropy_margin).alias(
            "min_token_entropy"
        ),
    )
    return (
        metrics.filter(~_fails_base_rule(rules))
        .select(groups, *FERTILITY_METRICS)
        .filter("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(F.count("*").alias("documents"), thresholds.alias("band"))
        .filter(
            (F.col("kind") == "script")
            | (F.col("documents") >= rules.min_language_documents)
        )
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's metrics with ``base_failed``, ``kept`` and any rejection ``reason``.

    Documents are checked against the thresholds for their ``lang``, falling back to their script
    if the language is rare or null or the column is missing. Thresholds are inclusive.

    Returns one row per input row, including null and duplicate ids; all duplicates count towards
    the medians. Null or empty text has no words, gets metrics of 0 and fails the base rule. Texts
    are never truncated. Other input columns are ignored, and empty input produces empty output.
    """
    with_thresholds = metrics = measure(docs, vocabularies)
    group_thresholds = broadcast_if_small(fit_thresholds(metrics, rules))
    for kind in ("lang", "script"):
        kind_thresholds = group_thresholds.filter(F.col("kind") == kind).selectExpr(
            f"name {kind}", f"band {kind}_band"
        )
        with_thresholds = lookup(with_thresholds, kind_thresholds, [kind], "left")
    thresholds = F.coalesce("lang_band", "script_band")
    # Entropy is bounded by text length, so lower the threshold for short texts.
    attainable_entropy = (1 - rules.entropy_margin) * F.log2("n_words")
    min_entropy = F.least(thresholds["min_token_entropy"], attainable_entropy)
    reason = (
        F.when(_fails_base_rule(rules), "base_rule")
        .when(
            F.col("fallback_share") > thresholds["max_fallback_share"], "byte_fallback"
        )
        .when(
            F.col("chars_per_token") < thresholds["min_chars_per_token"], "short_tokens"
        )
        .when(
            F.col("chars_per_token") > thresholds["max_chars_per_token"], "long_tokens"
        )
        .when(F.col("token_entropy") < min_entropy, "low_entropy")
    )
    return with_thresholds.select(
        *metrics.columns,
        _fails_base_rule(rules).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all columns unchanged."""
    return exclude_by_key(
        docs,
        evaluate_quality(docs, vocabularies, rules).filter("NOT kept"),
        _language(docs),
    )


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def _fails_base_rule(rules: QualityRules) -> Column:
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return (word_count < rules.min_words) | is_repetitive
