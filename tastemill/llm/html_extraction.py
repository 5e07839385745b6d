"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Block features come from the tags and names of its ancestors and the shape of its text. The CRF is
trained on pages with known main text and labels all blocks of a page jointly, so a one-word
paragraph inside an article is kept while a long teaser among adverts is dropped.
"""

import json
from dataclasses import asdict
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.documents import sanitize_text
from tastemill.llm.kernels.crf import ChainModel, fit_chains
from tastemill.llm.kernels.html_blocks import extract_leaf_blocks
from tastemill.llm.tasks import map_texts
from tastemill.sources import files

MAX_TRAINING_PAGES = 2000
EXTRACTED_SCHEMA = "page_id long, url string, text string, n_chars long, n_blocks int, n_main_blocks int"


def train(labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ChainModel:
    """Train a model on ``html`` and its ``main_text``, which has one line per article block.

    Samples at most ``max_pages`` distinct pages by hash. Features are extracted in Spark and the
    weights are fitted on the driver. Rows with a null in either column are skipped. If no rows
    remain, the model rejects every block.
    """

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        pages = [extract_leaf_blocks(html) for html in batch["html"].to_pylist()]
        texts, chains = zip(*pages, strict=True)
        labels = map(_label_blocks, texts, batch["main_text"].to_pylist())
        return {"chain": chains, "labels": list(labels)}

    pages = labelled_pages.select("html", "main_text").dropna()
    sample_fraction = max_pages / max(pages.count(), 1)
    sampled_pages = (
        pages.select(*(sanitize_text(name).alias(name) for name in pages.columns))
        .withColumn(
            "lot", F.pmod(F.xxhash64("html", "main_text"), F.lit(2**52)) / 2**52
        )
        # Prefilter with 2x oversampling to keep enough rows without each task sending its top N.
        .filter(F.col("lot") < 2 * sample_fraction)
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
    )
    schema = "chain array<array<string>>, labels array<boolean>"
    examples = map_texts(sampled_pages, featurize_batch, schema, "html").toArrow()
    return fit_chains(examples["chain"].to_pylist(), examples["labels"].to_pylist())


def extract(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract the main ``text`` of each ``html``, one block per line, in ``EXTRACTED_SCHEMA``.

    Character references are decoded and whitespace within a block is collapsed. A ``<br>`` ends
    a block. Scripts, styles, form controls and hidden elements are always excluded.

    Returns one row per input row, preserving ``page_id`` and ``url`` even if null or duplicated.
    Null or empty HTML gives empty text. Pages are parsed in full, in linear time. Other input
    columns are ignored, and empty input gives an empty result. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        rows = []
        for html in batch["html"].to_pylist():
            texts, chain = extract_leaf_blocks(html)
            main_blocks = [
                text
                for text, is_main in zip(texts, model.viterbi(chain), strict=True)
                if is_main
            ]
            text = "\n".join(main_blocks)
            rows.append((text, len(text), len(texts), len(main_blocks)))
        column_names = ("text", "n_chars", "n_blocks", "n_main_blocks")
        return dict(zip(column_names, zip(*rows, strict=True), strict=True))

    input_cols = (
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return map_texts(
        pages.select(*input_cols).toDF("page_id", "url", "html"),
        extract_batch,
        EXTRACTED_SCHEMA,
        "html",
    )


def save_model(spark: SparkSession, model: ChainModel, path: str) -> None:
    """Save a model to a new JSON file."""
    files.create_text(spark, path, json.dumps(asdict(model)))


def load_model(spark: SparkSession, path: str) -> ChainModel:
    """Load a model written by ``save_model``."""
    return ChainModel(**json.loads(files.read_text(spark, path)))


def _label_blocks(texts: list[str], main_text: str) -> list[bool]:
    """Label blocks by aligning with ``main_text``, so a headline repeated in a menu counts once."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(texts)
    for start, _, length in SequenceMatcher(
        None, texts, lines, False
    ).get_matching_blocks():
        labels[start : start + length] = [True] * length
    return labels
