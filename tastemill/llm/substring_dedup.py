"""Substring deduplication using relative Lempel-Ziv parsing.

Documents are greedily factorized against indexed blocks of reference text from earlier documents.
Factors of at least ``MIN_WORDS`` words are duplicate spans. A block can only yield such a factor if
it shares a window with the document, so all other blocks are skipped:

1. Texts are hash-partitioned into shards, and each shard emits one posting per distinct anchor.
2. Each repeated anchor is assigned a *home* block: the text segment where it first occurs.
3. Passages around repeated anchors are routed to that reference block. Identical windows have the
   same anchor, so they are co-located there. Unique text is not routed.
4. Each block parses its passages in ``doc_id`` order and adds unmatched text to its reference.

The block for a very frequent passage is split into parts of bounded size. Text left unmatched in
one part is parsed again, window by window, against the unmatched text from the other parts. Hashes
are only used for routing; every factor is compared word for word, so the result is exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    sanitize_text,
    join_annotations,
    drop_exact_duplicates,
)
from tastemill.llm.kernels.anchors import HASH_MULTIPLIER, anchor_runs
from tastemill.llm.kernels.lempel_ziv import ReferenceIndex
from tastemill.llm.kernels.ragged import as_binary, run_bounds
from tastemill.llm.kernels.words import EncodedWords, split_batch_by_bytes
from tastemill.llm.tasks import arrow_schema
from tastemill.sources.workspace import checkpoint

MIN_WORDS = 13
SHARD_BYTES = 6 * 2**20
SHARDS_PER_BUCKET = 3
HOME_BLOCK_WORDS = 1024
COPIES_PER_BLOCK = 256
ROWS_PER_BATCH = 10_000

POSTING_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<u4"), ("count", "<u2")])
ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<u4"), ("part_bits", "u1")])
# ``places`` holds the word offsets at which the same passage occurs in a document.
PASSAGES_SCHEMA = (
    f"block long, is_part boolean, {KEY_SCHEMA}, places array<int>, words binary"
)
PARSED_SCHEMA = (
    f"{KEY_SCHEMA}, places array<int>, n_words int, source_doc_id long, words binary"
)


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    copies_per_block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Return each duplicate span's document key, ``first_word``, ``n_words`` and ``source_doc_id``.

    ``first_word`` is zero-based, and spans may overlap. Together they cover exactly the windows of
    ``min_words`` words that also occur in a document with a smaller ``doc_id``. ``source_doc_id``
    identifies one such document.
    """
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    total_bytes = (
        docs_with_id.agg(F.sum(F.octet_length(sanitize_text()))).first()[0] or 0
    )
    shard_count = total_bytes // shard_bytes + 1
    shard = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(shard_count))
    texts = select_keyed_texts(drop_exact_duplicates(docs_with_id)).withColumn(
        "shard", shard
    )
    routes = _build_routes(
        texts, shard_count // SHARDS_PER_BUCKET + 1, min_words, copies_per_block
    )
    parsed = checkpoint(
        _factorize_passages(_extract_passages(texts, routes, min_words), min_words)
    )
    unmatched_windows = parsed.filter("words IS NOT NULL").withColumns(
        {"block": F.xxhash64("words"), "is_part": F.lit(False)}
    )
    factors = parsed.union(_factorize_passages(unmatched_windows, min_words)).filter(
        "words IS NULL"
    )
    return factors.select(
        *DOCUMENT_KEY,
        F.explode("places").alias("first_word"),
        "n_words",
        "source_doc_id",
    )


def remove_duplicate_spans(
    docs: DataFrame, spans: DataFrame | None = None, count_as: str | None = None
) -> DataFrame:
    """Remove the words covered by duplicate ``spans`` from each document's ``text``.

    Whitespace between the remaining words is preserved. ``count_as`` names a column to add or
    replace with the number of words removed. All other columns pass through, regardless of name.

    No rows are dropped. Null, empty and short texts are unchanged, and long texts are parsed in
    full. Rows with the same ``doc_id``, including duplicates, are not matched against each other.
    Rows with a null id are neither modified nor used as sources. Empty input produces empty output.
    """
    spans = find_duplicate_spans(docs) if spans is None else spans
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.array("first_word", "n_words")).alias("spans")
    )

    @F.arrow_udf("text string, removed long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (
                _remove_spans(text.as_py(), doc_spans.as_py())
                if doc_spans.is_valid
                else (None, 0)
            )
            for text, doc_spans in zip(texts, span_lists, strict=True)
        )
        return pa.array(rows, pa.struct({"text": pa.string(), "removed": pa.int64()}))

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        result = remove_spans_udf(
            F.when(annotation.isNotNull(), sanitize_text()), annotation["spans"]
        )
        count_cols = {count_as: result["removed"]} if count_as else {}
        return {"text": F.coalesce(result["text"], "text"), **count_cols}

    return join_annotations(docs, spans_by_doc, build_output_columns)


def _build_routes(
    texts: DataFrame, bucket_count: int, min_words: int, copies_per_block: int
) -> DataFrame:
    """Build each shard's ``ROUTE_DTYPE`` entries, one per anchor that is repeated in the corpus."""

    def build_postings(shard: pa.Table) -> pa.Table:
        # Sort so that a retried task picks the same home blocks regardless of input row order.
        shard = shard.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        words = EncodedWords(shard["text"].combine_chunks())
        runs = anchor_runs(words, min_words)
        anchors, first_indices, counts = np.unique(
            runs.anchors, return_index=True, return_counts=True
        )
        row_indices = runs.texts[first_indices]
        segments = (
            runs.firsts[first_indices] - words.bounds[row_indices]
        ) // HOME_BLOCK_WORDS
        home_blocks = _row_hashes(shard)[row_indices] + segments.astype(np.uint32)
        entries = np.rec.fromarrays(
            [anchors, home_blocks, np.minimum(counts, 2**16 - 1)], POSTING_DTYPE
        )
        bucketed = _pack_by_target(entries, anchors % bucket_count, "bucket")
        return bucketed.append_column(
            "shard", pa.repeat(shard["shard"][0], len(bucketed))
        )

    def assign_routes(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("shard")
        buffers = bucket["entries"].to_pylist()
        entries = np.frombuffer(b"".join(buffers), POSTING_DTYPE)
        shard_ids = (
            bucket["shard"]
            .to_numpy()
            .repeat([len(buf) // POSTING_DTYPE.itemsize for buf in buffers])
        )
        _, first_indices, inverse = np.unique(
            entries["anchor"], return_index=True, return_inverse=True
        )
        anchor_counts = np.bincount(inverse, entries["count"])[inverse]
        # Round part counts up to a power of four so a passage's anchors usually get the same count.
        part_bits = 2 * np.ceil(
            np.log2(np.maximum(anchor_counts / copies_per_block, 1)) / 2
        )
        home_blocks = entries["home"][first_indices][inverse]
        routes = np.rec.fromarrays(
            [entries["anchor"], home_blocks, part_bits], ROUTE_DTYPE
        )
        return _pack_by_target(
            routes[anchor_counts > 1], shard_ids[anchor_counts > 1], "shard"
        )

    postings = texts.groupBy("shard").applyInArrow(
        build_postings, "bucket long, entries binary, shard long"
    )
    return postings.groupBy("bucket").applyInArrow(
        assign_routes, "shard long, entries binary"
    )


def _extract_passages(texts: DataFrame, routes: DataFrame, min_words: int) -> DataFrame:
    """Return a ``PASSAGES_SCHEMA`` row for each maximal run of windows routed to the same block."""
    schema = arrow_schema(PASSAGES_SCHEMA)

    def extract_from_shard(shard: pa.Table, packed_routes: pa.Table) -> pa.Table:
        shard_routes = np.frombuffer(
            b"".join(packed_routes["entries"].to_pylist()), ROUTE_DTYPE
        )
        if not len(shard_routes):
            return schema.empty_table()
        shard_routes = shard_routes[np.argsort(shard_routes["anchor"])]
        words = EncodedWords(shard["text"].combine_chunks())
        runs = anchor_runs(words, min_words)
        run_routes = shard_routes[
            np.searchsorted(shard_routes["anchor"], runs.anchors) % len(shard_routes)
        ]
        matched_runs = np.flatnonzero(run_routes["anchor"] == runs.anchors)
        run_routes = run_routes[matched_runs]
        row_indices = runs.texts[matched_runs]
        part_counts = 1 << run_routes["part_bits"].astype(np.int64)
        block_ids = (
            part_counts + _row_hashes(shard)[row_indices] % part_counts
        ) << 32 | run_routes["home"]
        bounds = run_bounds(
            block_ids, row_indices, matched_runs - np.arange(len(matched_runs))
        )
        first, last = bounds[:-1], bounds[1:] - 1
        starts = runs.firsts[matched_runs[first]]
        ends = runs.lasts[matched_runs[last]] + min_words
        key_cols = shard.select(DOCUMENT_KEY).take(row_indices[first]).columns
        offsets = pa.ListArray.from_arrays(
            range(len(bounds)), starts - words.bounds[row_indices[first]]
        )
        passage_cols = [offsets, list(words.phrases(starts, ends))]
        return pa.table(
            [block_ids[first], part_counts[first] > 1, *key_cols, *passage_cols],
            schema=schema,
        )

    return (
        texts.groupBy("shard")
        .cogroup(routes.groupBy("shard"))
        .applyInArrow(extract_from_shard, PASSAGES_SCHEMA)
    )


def _factorize_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Factorize each block's passages into ``PARSED_SCHEMA`` rows.

    Rows with null ``words`` are factors. The rest are windows left unmatched in one part of a
    split block.
    """
    schema = arrow_schema(PARSED_SCHEMA)

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_batch_by_bytes(batch, "words")
        )
        blocks = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("block")
        )
        rows = (
            row for _, block in blocks for row in _factorize_block(block, min_words)
        )
        for batch_rows in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)

    ordered = passages.repartition("block").sortWithinPartitions(
        "block", *DOCUMENT_KEY, "places"
    )
    return ordered.mapInArrow(factorize_partition, PARSED_SCHEMA)


def _factorize_block(passages: Iterator[dict], min_words: int) -> Iterator[tuple]:
    reference, pending = ReferenceIndex(min_words), []
    for doc_id, doc_passages in groupby(passages, itemgetter("doc_id")):
        # Defer indexing each document until the next one starts, to prevent self-matches.
        for words, source_doc_id in pending:
            reference.add(words, source_doc_id)
        pending, unmatched_windows = [], defaultdict(list)
        for passage in doc_passages:
            words, offsets = passage["words"].split(b" "), passage["places"]
            content_hash = passage["content"]
            factors = list(reference.parse(words))
            for start, length, source_doc_id in factors:
                yield doc_id, content_hash, [
                    offset + start for offset in offsets
                ], length, source_doc_id, None
            for start, end in reference.novel(len(words), factors):
                pending.append((words[start:end], doc_id))
                for pos in (
                    range(start, end - min_words + 1) if passage["is_part"] else ()
                ):
                    window = b" ".join(words[pos : pos + min_words])
                    unmatched_windows[content_hash, window] += [
                        offset + pos for offset in offsets
                    ]
        for (content_hash, window), offsets in unmatched_windows.items():
            yield doc_id, content_hash, offsets, min_words, None, window


def _row_hashes(table: pa.Table) -> np.ndarray:
    doc_ids, content_hashes = (
        table[name].to_numpy().view(np.uint64) for name in DOCUMENT_KEY
    )
    return (
        (doc_ids * HASH_MULTIPLIER ^ content_hashes) * HASH_MULTIPLIER >> 32
    ).astype(np.uint32)


def _pack_by_target(
    entries: np.ndarray, targets: np.ndarray, target_col: str
) -> pa.Table:
    """Pack ``entries`` into one binary value per target to avoid per-row overhead."""
    order = np.argsort(targets, kind="stable")
    bounds = run_bounds(targets[order])
    unique_targets = targets[order[bounds[:-1]]].astype(np.int64)
    return pa.table(
        {target_col: unique_targets, "entries": as_binary(entries[order], bounds)}
    )


def _remove_spans(text: str, spans: list[list[int]]) -> tuple[str, int]:
    """Remove each word covered by ``spans``, along with its trailing whitespace.

    Returns the remaining text and the number of words removed.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_numbers = np.cumsum(np.diff(in_word.astype(np.int8), prepend=0) > 0)
    removed = np.zeros(word_numbers[-1] + 1, bool)
    for first_word, count in spans:
        removed[first_word + 1 : first_word + 1 + count] = True
    return data[~removed[word_numbers]].tobytes().decode(), int(removed.sum())
