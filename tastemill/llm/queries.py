"""Queries that run the text operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    quality,
    simhash,
    substring_dedup,
    warc,
)
from tastemill.llm.documents import WORD_PATTERN, read_corpus_table, sanitize_text
from tastemill.llm.vocabularies import Vocabulary
from tastemill.sources.workspace import output_path

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
FOLDS, HELD_OUT_FOLD = 4, 2


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and list each page's record."""
    archive_dir = output_path(spark, output_dir, "archives")
    warc.write_pages_to_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return (
        substring_dedup.remove_duplicate_spans(docs, count_as="n_removed")
        .withColumn(
            "kept", F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0)
        )
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or edited benchmark items, and list those items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).drop("text")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the lines removed."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs, count_as="n_dropped_lines")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 25% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = language_id.train(
        docs.filter(~held_out), Vocabulary.read(LANGUAGE_VOCABULARY)
    )
    predictions = language_id.predict(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_corpus_table(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, Vocabulary.read(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility, filter result and rejection reason."""
    results = quality.evaluate_quality(
        read_corpus_table(spark, data_dir), quality.load_public_vocabularies()
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    status_cols = ("base_failed", "kept", "reason")
    return results.select(
        "doc_id", *count_cols, *status_cols, "script", *quality.FERTILITY_METRICS
    )
