"""Test packing against a reference best-two-fit implementation, and token ids against the tokenizer."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import packing, queries
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.best_two_fit import bin_patterns
from tastemill.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def planned_bins(lengths, capacity):
    patterns = bin_patterns(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    ]


def reference_chunks(rows, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validated_bin_lengths(rows):
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(bins[row.sequence_id])
        bins[row.sequence_id].append(row.length)
    return [sorted(lengths) for lengths in bins.values()]


@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=10))
def test_histogram_plan_matches_reference_packing(groups):
    lengths = [length for length, count in groups for _ in range(count)]
    assert planned_bins(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.append(0, np.random.default_rng(0).integers(10**9, size=4096))
    patterns = list(bin_patterns(histogram))
    assert len(patterns) < 5 * 4096
    assert (
        sum(pattern.total() * count for pattern, count in patterns) == histogram.sum()
    )


def test_assigns_pieces_to_planned_bins(spark):
    rng = Random(0)
    lengths = [rng.choice([37, rng.randint(1, 100)]) for _ in range(400)]
    pieces = spark.createDataFrame(
        [(n, "old") for n in lengths], "length int, offset string"
    )
    packed = packing.pack_pieces(with_clashing_columns(pieces), 100)
    assert validated_bin_lengths(packed.collect()) == reference_best_two_fit(
        lengths, 100
    )
    assert packing.pack_pieces(pieces.limit(0)).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        packing.pack_pieces(
            spark.createDataFrame([(None,), (0,), (5,), (11,)], "length int"), 10
        )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, random_text(Random(0), 20_000, "fr"))]
    rows += [(50, "a " * 63), (51, "a " * 64), (51, "a " * 64)]
    docs = with_clashing_columns(documents(spark, rows))
    pieces = packing.tokenize_and_split(
        docs, Vocabulary.read(queries.PACKING_VOCABULARY), 1, 64
    )
    expected = list(reference_chunks(rows, 64))
    assert sorted_rows(pieces.collect()) == sorted_rows(expected)
    unpacked = [
        (row.doc_ids[i], row.ids[4 * (end - row.lengths[i]) : 4 * end])
        for row in packing.assemble_sequences(packing.pack_pieces(pieces, 64)).collect()
        for i, end in enumerate(accumulate(row.lengths))
    ]
    assert sorted_rows(unpacked) == sorted_rows(
        (piece[0], piece[-1]) for piece in expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_whitespace_preserving_vocabulary_round_trips_text(spark, name):
    token_bytes = [
        *Vocabulary.read("byte_bpe_50k.tiktoken").pieces(),
        b"<|endoftext|>",
        b"",
    ]
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    pieces = packing.tokenize_and_split(
        docs, Vocabulary.read(name), len(token_bytes) - 1, 64
    )
    decoded = [b""] * len(EDGE_CASE_TEXTS)
    for piece in sorted(pieces.collect()):
        decoded[piece.doc_id] += b"".join(
            token_bytes[n] for n in np.frombuffer(piece.ids, "<u4")
        )
    assert decoded == [(text or "").encode() for text in EDGE_CASE_TEXTS]


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    packed = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_chunks(rows, 4096)
    ]
    assert sorted_rows(row[:5] for row in packed) == sorted_rows(expected)
    bin_totals = [sum(lengths) for lengths in validated_bin_lengths(packed)]
    assert max(bin_totals) <= 4096 and len(bin_totals) <= sum(bin_totals) // 4096 + 2
