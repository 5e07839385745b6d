"""Compute per-document token counts in flat token files by scanning for separators.

Each file contains only little-endian token ids, with an end-of-document id after each document and
no index. Files are split into blocks that are scanned in parallel, so one huge file takes no longer
than many small ones. A prefix scan over the per-block summaries then gives each block the number of
preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.llm.tasks import arrow_schema, list_files, resolve_uri
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

BLOCK_TOKENS = 2**21
BLOCKS_PER_TASK = 8
BLOCKS_PER_GROUP = 256
BLOCK_SCAN_SCHEMA = (
    "uri string, block long, first long, file_tokens long, separators array<int>"
)


def document_lengths(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_bytes: int = 2,
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files under ``folder``.

    Each row has the file's ``uri``, the zero-based ``document`` index within that file, the
    ``start`` offset and ``n_tokens``, excluding the separator. Consecutive separators produce an
    empty document. Tokens after a file's last separator form a document with ``terminated`` false.

    A document may span any number of blocks, but not multiple files. Empty files and folders
    produce no rows. A file that ends in the middle of an id raises an error.
    """
    if not 0 <= separator < 256**id_bytes:
        raise ValueError(f"{separator} is not an id of {id_bytes} bytes")
    blocks = _blocks(list_files(spark, folder, pattern), id_bytes, block_tokens)
    scanned = checkpoint(_scan(blocks, separator, id_bytes, block_tokens))
    ends = _with_prefix_scan(scanned).withColumn(
        "previous", F.concat(F.array(F.lit(None).cast("int")), "separators")
    )
    end = F.col("first") + F.col("end.separators")
    start = (
        F.coalesce(F.col("first") + F.col("end.previous"), "end_before", F.lit(-1)) + 1
    )
    return (
        ends.select(
            "*",
            F.posexplode(F.arrays_zip("separators", "previous")).alias("nth", "end"),
        )
        .filter(end.isNotNull())
        .select(
            "uri",
            (F.col("documents_before") + F.col("nth")).alias("document"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )
    )


def file_totals(lengths: DataFrame) -> DataFrame:
    """Return each file's document count, token count, max document length and truncation flag."""
    return lengths.groupBy("uri").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
        (~F.bool_and("terminated")).alias("cut_off"),
    )


def _blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    alignment_error = F.raise_error(
        F.concat("uri", F.lit(" ends in the middle of an id"))
    )
    is_aligned = F.col("length") % id_bytes == 0
    token_count = F.when(is_aligned, F.expr(f"length div {id_bytes}")).otherwise(
        alignment_error
    )
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens)
    )
    blocks, metrics = checkpoint_with_metrics(
        files.filter("length > 0")
        .select("uri", token_count.alias("file_tokens"))
        .select("uri", F.posexplode(offsets).alias("block", "first"), "file_tokens"),
        blocks=F.count("*"),
    )
    return blocks.repartition(metrics["blocks"] // BLOCKS_PER_TASK + 1, "uri", "block")


def _scan(
    blocks: DataFrame, separator: int, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Find the document end offsets within each block. EOF ends an unterminated document."""
    schema = arrow_schema(BLOCK_SCAN_SCHEMA)

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            remaining = block["file_tokens"] - block["first"]
            fs, path = resolve_uri(block["uri"])
            with fs.open_input_file(path) as f:
                data = f.read_at(
                    min(remaining, block_tokens) * id_bytes, block["first"] * id_bytes
                )
            ids = np.frombuffer(data, f"<u{id_bytes}", min(remaining, block_tokens))
            ends = np.flatnonzero(ids == separator)
            if len(ids) == remaining and ids[-1] != separator:
                ends = np.append(ends, len(ids))
            yield pa.RecordBatch.from_pylist([{**block, "separators": ends}], schema)

    return blocks.mapInArrow(find_separators, BLOCK_SCAN_SCHEMA)


def _with_prefix_scan(scanned: DataFrame) -> DataFrame:
    """Add each block's ``documents_before`` and ``end_before``, the previous separator's offset.

    The prefix scan has two levels, within groups of blocks and across group totals, so that no
    single task has to process all blocks of a file.
    """

    def preceding_window(partition_cols: list[str], order_col: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    keys = ["uri", "group"]
    blocks = scanned.withColumns(
        {
            "group": F.expr(f"block div {BLOCKS_PER_GROUP}"),
            "documents": F.size("separators"),
            "last_end": F.col("first") + F.try_element_at("separators", F.lit(-1)),
        }
    )
    file_window = preceding_window(["uri"], "group")
    group_window = preceding_window(keys, "block")
    group_offsets = (
        blocks.groupBy(*keys)
        .agg(F.sum("documents").alias("documents"), F.max("last_end").alias("last_end"))
        .select(
            *keys,
            F.zeroifnull(F.sum("documents").over(file_window)).alias(
                "opening_documents"
            ),
            F.max("last_end").over(file_window).alias("opening_end"),
        )
    )
    docs_before = F.col("opening_documents") + F.zeroifnull(
        F.sum("documents").over(group_window)
    )
    end_before = F.greatest("opening_end", F.max("last_end").over(group_window))
    return blocks.join(group_offsets, keys).withColumns(
        {"documents_before": docs_before, "end_before": end_before}
    )
