"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are globally sorted by Gray rank and split into *pages*, each forming one tree
of the index. Tasks compare a page with itself and with any other pages that cannot be pruned by
their roots' common bits. They emit a spanning forest instead of all matching pairs.

To limit the number of candidate page pairs, the bits are split into blocks such that two matching
fingerprints must agree on some of them. There is one sorted permutation *table* for each such
combination of blocks, which are moved to the front as its *key*. Pages are partitioned by range
rather than by key, so a hot key is spread over many tasks.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemill.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    exclude_by_key,
    drop_exact_duplicates,
)
from tastemill.llm.kernels.gray_index import GrayIndex, connected_components
from tastemill.llm.kernels.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from tastemill.llm.kernels.words import EncodedWords
from tastemill.llm.tasks import arrow_schema, map_texts
from tastemill.operators.components import contract_to_stars
from tastemill.operators.joins import lookup
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
PAGE_SIZE = 10_000
# Key width is chosen so that at least this many keys fit in a page, assuming random fingerprints.
KEYS_PER_PAGE = 4
PAGES_SCHEMA = "table int, end_keys array<long>, mask long, pattern long, ranks binary, members binary"


class _PermutationTable(NamedTuple):
    """A permutation of bit blocks, each given as (lowest bit, width), and the key width in bits."""

    blocks: list[tuple[int, int]]
    key_bits: int


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the key and 64-bit SimHash ``fingerprint`` of each document.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces
    and hashed with XXH64. A bit is 1 if it is set in more than half the hashes, so ties give 0. A
    text with fewer words forms a single shingle, and null or empty text has fingerprint 0.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords(pc.ascii_lower(batch["text"]))
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        row_indices = parent_indices(lengths_to_bounds(shingle_counts))
        ends = np.minimum(starts + shingle_words, words.bounds[1:][row_indices])
        digests = map(xxh64_intdigest, words.phrases(starts, ends), repeat(SEED))
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        majority_bits = np.empty((len(shingle_counts), 8, 8), bool)
        for byte in range(8):
            byte_counts = np.bincount(
                row_indices * 256 + hash_bytes[:, byte],
                minlength=len(shingle_counts) * 256,
            )
            majority_bits[:, byte] = (
                2 * (byte_counts.reshape(-1, 256) @ byte_to_bits)
                > shingle_counts[:, None]
            )
        return {
            "fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")
        }

    return map_texts(
        select_keyed_texts(docs), fingerprint_batch, f"{KEY_SCHEMA}, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``root``, the lowest in its connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. Roots get no output row.
    """
    distinct, metrics = checkpoint_with_metrics(
        fingerprints.select("fingerprint").distinct(), n=F.count("*")
    )
    tables = _build_permutation_tables(
        max_distance, metrics["n"] * KEYS_PER_PAGE // page_size
    )
    pages = checkpoint(_build_index_pages(distinct, tables, page_size))

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _build_spanning_forest(row.as_py(), tables, max_distance)

    left_pages = pages.selectExpr("page AS first", "table", "ranks", "members")
    right_pages = pages.selectExpr(
        "page AS second", "ranks AS more_ranks", "members AS more_members"
    )
    pairs = lookup(
        _find_candidate_page_pairs(pages, max_distance), left_pages, ["first"]
    )
    pairs = lookup(pairs, right_pages, ["second"]).repartition("first", "second")
    comparisons = left_pages.unionByName(pairs, allowMissingColumns=True)
    edges = comparisons.mapInArrow(search_pages, "node long, lower long")
    stars = contract_to_stars(checkpoint(edges.distinct()))
    return stars.selectExpr("node AS fingerprint", "lower AS root")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each document's key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    ``component_id`` is the smallest ``doc_id`` in the group, and is null only if all ids are null.
    ``is_first`` marks that document, with ties on ``doc_id`` broken by content hash.

    Returns one row per input row, including duplicates. Null and empty texts have fingerprint 0
    and are clustered like any other text. Texts are never truncated, other input columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    roots = cluster_fingerprints(fingerprints, max_distance, page_size)
    clustered = checkpoint(
        lookup(fingerprints, roots, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    representatives = clustered.groupBy("root").agg(F.min(sort_key).alias("first"))
    return lookup(clustered, representatives, ["root"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each near-duplicate group, with all columns of ``docs``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_by_key(drop_exact_duplicates(docs), groups.filter("NOT is_first"))


def _build_permutation_tables(
    max_distance: int, min_keys: int
) -> list[_PermutationTable]:
    """Build one permutation table for each combination of key blocks.

    With ``max_distance + n`` blocks, a matching pair agrees on at least ``n``. Use the smallest
    ``n`` that makes the key wide enough for ``min_keys`` distinct values.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    n_key_blocks = 1
    while 64 * n_key_blocks / (max_distance + n_key_blocks) < min_keys.bit_length():
        n_key_blocks += 1
    n_blocks = max_distance + n_key_blocks
    blocks = [
        (low, high - low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [
        _PermutationTable(
            [*key, *(block for block in blocks if block not in key)],
            sum(w for _, w in key),
        )
        for key in combinations(blocks, n_key_blocks)
    ]


def _permute_fingerprint(fingerprint: Column, table: _PermutationTable) -> Column:
    code = F.lit(0).cast("long")
    ends = accumulate(width for _, width in table.blocks)
    for (low, width), end in zip(table.blocks, ends, strict=True):
        block = F.shiftrightunsigned(
            F.shiftleft(fingerprint, 64 - low - width), 64 - width
        )
        code = code.bitwiseOR(F.shiftleft(block, 64 - end))
    return code


def _build_index_pages(
    fingerprints: DataFrame, tables: list[_PermutationTable], page_size: int
) -> DataFrame:
    """Build ``PAGES_SCHEMA`` rows in Gray order, with each page's boundary keys and common bits."""
    codes = F.array(
        *(_permute_fingerprint(F.col("fingerprint"), table) for table in tables)
    )
    ranked = fingerprints.select(
        "fingerprint", F.posexplode(codes).alias("table", "rank")
    )
    # The Gray rank is the prefix XOR of the code's bits, starting at the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    schema = arrow_schema(PAGES_SCHEMA)

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, table_ids, ranks = (column.to_numpy() for column in batch.columns)
            for start, end in pairwise(
                run_bounds(table_ids, np.arange(len(batch)) // page_size)
            ):
                page_codes = _ranks_to_gray_codes(ranks[start:end].tobytes())
                boundary_keys = np.unique(
                    page_codes[[0, -1]] >> (64 - tables[table_ids[start]].key_bits)
                )
                mask = ~(
                    np.bitwise_or.reduce(page_codes) ^ np.bitwise_and.reduce(page_codes)
                )
                root = (
                    value.view(np.int64)
                    for value in (boundary_keys, mask, page_codes[0])
                )
                leaves = (column[start:end].tobytes() for column in (ranks, members))
                page = (table_ids[start], *root, *leaves)
                yield pa.record_batch([[value] for value in page], schema=schema)

    ordered = ranked.repartitionByRange("table", "rank").sortWithinPartitions(
        "table", "rank"
    )
    return ordered.mapInArrow(split_into_pages, PAGES_SCHEMA).withColumn(
        "page", F.monotonically_increasing_id()
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return page pairs that share a key and whose roots are within ``max_distance`` bits."""
    roots = pages.select(
        "page", "table", "mask", "pattern", F.explode("end_keys").alias("key")
    )
    distance_lower_bound = F.expr(
        "bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)"
    )
    return (
        roots.alias("a")
        .join(roots.alias("b"), ["table", "key"])
        .filter(F.expr("a.page < b.page") & (distance_lower_bound <= max_distance))
        .selectExpr("a.page AS first", "b.page AS second")
    )


def _ranks_to_gray_codes(rank_bytes: bytes) -> np.ndarray:
    ranks = np.frombuffer(rank_bytes, np.uint64)
    return ranks ^ (ranks >> 1)


def _build_spanning_forest(
    comparison: dict, tables: list[_PermutationTable], max_distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges connecting near-duplicates within one page or across two."""
    codes = _ranks_to_gray_codes(comparison["ranks"])
    right_codes = _ranks_to_gray_codes(comparison["more_ranks"] or b"")
    members = np.frombuffer(
        comparison["members"] + (comparison["more_members"] or b""), np.int64
    )
    if len(right_codes):
        queries, index_limits, query_offset = (
            right_codes,
            np.full(len(right_codes), len(codes)),
            len(codes),
        )
    else:
        queries, index_limits, query_offset = codes, np.arange(len(codes)), 0
    key_mask = 2**64 - 2 ** (64 - tables[comparison["table"]].key_bits)
    matches = GrayIndex(codes).search(queries, index_limits, max_distance, key_mask)
    roots = members[
        connected_components(
            len(members),
            ((query_offset + query_idx, code_idx) for query_idx, code_idx in matches),
        )
    ]
    lower, node = np.sort([members, roots], axis=0)[:, members != roots]
    return pa.record_batch({"node": node, "lower": lower})
