"""Benchmark decontamination using CGK embedding, sampling LSH and exact edit distance.

A document is contaminated if it contains a passage within a few word edits of a benchmark item,
ignoring case, punctuation and whitespace. Item-sized windows of each text are embedded with random
walks and looked up in hash tables of the items, using enough repetitions to reach the target
recall. Each candidate is then verified exactly, so hash collisions cause no false positives.

The benchmark is broadcast, so the texts are never shuffled. It is processed in blocks of bounded
size, with one pass over the corpus per block.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    sanitize_text,
    join_annotations,
    exclude_by_key,
)
from tastemill.llm.kernels.cgk import FIRST_SYMBOL, UNKNOWN, ItemIndex, Match
from tastemill.llm.kernels.words import EncodedWords
from tastemill.llm.tasks import WorkerLocal, map_texts
from tastemill.operators.ordering import with_preceding_sum
from tastemill.sources.tables import empty_table
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

LEAKS_SCHEMA = f"{KEY_SCHEMA}, item_id long, edits int, first_term int, n_terms int"
# Scripts written without spaces; each character is treated as a separate term.
UNSEGMENTED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. A *term* is a lowercased, NFKC-normalized run of letters and digits."""

    # Maximum edits between a passage and an item, per term of the item.
    max_edit_ratio: float = 0.2
    # Target recall for passages with the maximum number of edits at random positions. Recall is
    # higher for closer matches, and exact matches are always found.
    target_recall: float = 0.99
    # Shorter items, such as "none of the above", are too common to indicate a leak.
    min_item_terms: int = 5
    # Bytes of benchmark text to index and broadcast at a time.
    block_bytes: int = 2 * 2**20
    seed: int = 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the closest passage per matching document and ``item_id``, in ``LEAKS_SCHEMA``.

    ``benchmark`` has an integer ``item_id``, which may be null or duplicated, and a ``text``. Null,
    empty or too-short items match nothing, and duplicate rows are counted once.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items = with_preceding_sum(
        items, [], ["item_id", "text"], F.octet_length("text"), "before"
    )
    items, metrics = checkpoint_with_metrics(
        items.withColumn("block", F.expr(f"before div {config.block_bytes}")),
        last=F.max("block"),
    )
    blocks = (
        items.filter(F.col("block") == block_id)
        for block_id in range((metrics["last"] or 0) + 1)
    )
    leaks = (
        _search_block(select_keyed_texts(docs), block.toArrow(), config)
        for block in blocks
    )
    return reduce(lambda acc, df: acc.union(df), leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their ``min_edits`` to ``docs``.

    Existing columns with these names are replaced; all others pass through. Returns one row per
    input row, including rows with null or duplicate ids. Null or empty texts are never flagged, and
    an empty benchmark flags nothing. Texts are searched in full. Empty input gives an empty result.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks = find_leaks(docs, benchmark, config)
    annotations = leaks.groupBy(*DOCUMENT_KEY).agg(
        item_ids, F.min("edits").alias("min_edits")
    )

    def build_flag_columns(annotation: Column) -> dict[str, Column]:
        return {
            "contaminated": annotation.isNotNull(),
            "item_ids": F.coalesce(annotation["item_ids"], F.array()),
            "min_edits": annotation["min_edits"],
        }

    return join_annotations(docs, annotations, build_flag_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the columns unchanged."""
    return exclude_by_key(docs, find_leaks(docs, benchmark, config))


def _search_block(
    texts: DataFrame, items: pa.Table, config: LeakSearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    items = items.sort_by("before")
    item_words = EncodedWords(items["text"].combine_chunks())
    vocabulary = _extract_terms(item_words.distinct).flatten().unique()
    symbols, bounds = _encode_terms(item_words, vocabulary)
    eligible_indices = np.flatnonzero(np.diff(bounds) >= max(config.min_item_terms, 1))
    if not len(eligible_indices):
        return empty_table(spark, LEAKS_SCHEMA)
    sequences = [symbols[bounds[i] : bounds[i + 1]] for i in eligible_indices]
    index = ItemIndex(
        sequences, config.max_edit_ratio, config.target_recall, config.seed
    )
    lookup = (
        vocabulary,
        index,
        items["item_id"].combine_chunks().take(eligible_indices),
    )
    shared_lookup = WorkerLocal(spark, lambda: lookup)

    def search_batch(batch: pa.RecordBatch) -> dict:
        vocabulary, index, item_ids = shared_lookup.get()
        matches = index.search(*_encode_terms(EncodedWords(batch["text"]), vocabulary))
        match_columns = Match(
            *np.array(matches, np.int64).reshape(-1, len(Match._fields)).T
        )
        return {
            **{name: batch[name].take(match_columns.text) for name in DOCUMENT_KEY},
            "item_id": item_ids.take(match_columns.item),
            "edits": match_columns.edits,
            "first_term": match_columns.start,
            "n_terms": match_columns.end - match_columns.start,
        }

    leaks = checkpoint(map_texts(texts, search_batch, LEAKS_SCHEMA))
    shared_lookup.release()
    return leaks


def _extract_terms(words: pa.StringArray) -> pa.ListArray:
    """Split each word into normalized terms, returning null for words with no terms."""
    normalized = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    spaced = pc.replace_substring_regex(
        normalized, rf"({UNSEGMENTED_SCRIPT_PATTERN})|[^\pL\pM\pN]+", r" \1 "
    )
    trimmed = pc.ascii_trim_whitespace(spaced)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _encode_terms(
    words: EncodedWords, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as term ids. Unknown terms share one id, preserving edit distances to items."""
    terms = _extract_terms(words.distinct)
    term_ids = pc.add(pc.index_in(terms.values, vocabulary), FIRST_SYMBOL).fill_null(
        UNKNOWN
    )
    return words.expand(
        pa.ListArray.from_arrays(terms.offsets, term_ids.cast(pa.int32()))
    )
