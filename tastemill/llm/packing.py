"""Pack documents into training sequences with best-two-fit, splitting only oversized documents.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence length. The
packing plan is built from that histogram, and Spark assigns each piece to a slot of its length.
The result matches a single best-two-fit run over the whole corpus, regardless of partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.documents import select_keyed_texts
from tastemill.llm.kernels.best_two_fit import PackingPlan
from tastemill.llm.kernels.ragged import (
    as_binary,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
)
from tastemill.llm.tasks import WorkerLocal, map_texts
from tastemill.llm.vocabularies import Vocabulary
from tastemill.sources.workspace import checkpoint

MAX_SEQUENCE_LENGTH = 4096
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of up to ``capacity`` ids.

    Each row has ``doc_id``, a zero-based ``piece`` index, ``start`` (the token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Other input columns are ignored.

    Null or empty text yields only the EOS token. Each input row is a separate document, even with
    a null or duplicate id. Texts are never truncated, and empty input produces empty output.
    """
    encoder = WorkerLocal(docs.sparkSession, vocabulary.text_encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded = encoder.get()(batch["text"])
        token_ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = parent_indices(lengths_to_bounds(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": as_binary(ids_with_eos, lengths_to_bounds(piece_lengths)),
        }

    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), tokenize_batch, PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` based on its ``length``.

    Each sequence is filled with the longest pieces that fit. Its shortest piece is then swapped for
    two unpacked pieces if that leaves less unused space. Pieces are contiguous from offset 0.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. Rows
    of equal length, including duplicates, are assigned slots in input order. A length that is null
    or outside 1 to ``capacity`` raises ``ValueError``. Empty input produces empty output.
    """
    indexed = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    counts = checkpoint(indexed.groupBy("length", "part").count())
    plan = PackingPlan(_length_histogram(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = plan.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    # To avoid skew on frequent lengths, rank within each input partition and combine only counts.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = counts.select(
        "length", "part", (running_count - F.col("count")).alias("earlier")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("number")) - 1
    )
    return (
        indexed.join(rank_offsets, ["length", "part"])
        .withColumn("rank", F.col("earlier") + local_rank)
        .withColumn("place", assign_slots("length", "rank"))
        .select("row.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _length_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by length. Invalid lengths are grouped under 0 to bound the rows collected."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in counts.groupBy(length).sum("count").collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram
