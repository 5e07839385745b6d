"""Test leak detection against a reference edit distance for false positives and target recall."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm import decontamination, queries
from tastemill.llm.decontamination import LeakSearchConfig
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.cgk import RandomWalks, find_best_match_end
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    random_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def edit_distances_by_end(item, words):
    """Return the minimum edit distance from ``item`` to a span ending at each position in ``words``."""
    positions = np.arange(len(words) + 1)
    row = np.zeros_like(positions)
    words = np.array(words)
    for prefix_length, term in enumerate(item, 1):
        row = np.append(
            prefix_length, np.minimum(row[1:] + 1, row[:-1] + (words != term))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(item, region):
    distances = edit_distances_by_end(item, region)
    assert find_best_match_end(item, region) == (distances.min(), distances.argmin())


def test_one_word_shift_gives_small_hamming_distance():
    window = np.arange(3, 203)
    embeddings = RandomWalks(200, 50, seed=0).embeddings(
        np.array([window, window + 1, window[::-1]])
    )
    shifted_dist, reversed_dist = np.median(
        [(emb[:, 1:] != emb[:, :1]).mean(axis=0) for emb in embeddings], axis=0
    )
    assert shifted_dist < 0.05 and reversed_dist > 0.95


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(max_edit_ratio=0.1, block_bytes=3000)],
)
def test_finds_edited_items_without_false_positives(spark, search):
    rng = Random(5)
    items = [
        random_words(rng, count)
        for count in (5, 8, 14, 15, 20, 21, 33, 36, 59, 120, 300) * 2
    ]
    texts = []
    for i in range(660):
        item = items[i % len(items)]
        edits = int(len(item) * search.max_edit_ratio) + rng.choice(
            [0, 0, 0, 0, 2, -999]
        )
        padding = [random_words(rng, rng.choice([0, 30])) for _ in range(2)]
        texts.append(padding[0] + apply_random_edits(rng, item, edits) + padding[1])
    expected = {
        (doc_id, item_id, int(edits))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(set(item) & set(words)) > len(set(item)) // 2
        if (edits := edit_distances_by_end(item, words).min())
        <= len(item) * search.max_edit_ratio
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    leaks = decontamination.find_leaks(docs, benchmark, search).collect()
    actual = {(leak.doc_id, leak.item_id, leak.edits) for leak in leaks}
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= search.target_recall * len(expected) > 500
    for leak in leaks:
        passage = texts[leak.doc_id][leak.first_term :][: leak.n_terms]
        assert edit_distances_by_end(items[leak.item_id], passage)[-1] == leak.edits


# Transformations that apply ``n`` edits in contiguous runs.
CLUSTERED_EDITS = {
    "start cut off": lambda item, n: item[n:],
    "end cut off": lambda item, n: item[:-n],
    "both cut off": lambda item, n: item[n // 2 : -(n // 2)],
    "start replaced": lambda item, n: ["other"] * n + item[n:],
    "early insertion": lambda item, n: item[:2] + ["other"] * n + item[2:],
    "early deletion": lambda item, n: item[:2] + item[2 + n :],
}


@pytest.mark.parametrize("change", CLUSTERED_EDITS.values(), ids=CLUSTERED_EDITS)
def test_finds_items_with_clustered_edits(spark, change):
    rng = Random(8)
    items = [random_words(rng, count) for count in (10, 20, 40, 60, 120, 130, 400) * 3]
    texts = [change(item, len(item) // 5) for item in items]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    leaks = sorted(decontamination.find_leaks(docs, benchmark).collect())
    assert [(leak.doc_id, leak.item_id) for leak in leaks] == [
        (n, n) for n in range(len(items))
    ]
    for leak, item, words in zip(leaks, items, texts, strict=True):
        passage = words[leak.first_term :][: leak.n_terms]
        assert edit_distances_by_end(item, words).min() == leak.edits
        assert edit_distances_by_end(item, passage)[-1] == leak.edits


def test_handles_edge_case_documents_and_items(spark):
    rng = Random(6)
    item = random_words(rng, 20)
    long_text = random_text(rng, 100_000)
    items = [(1, " ".join(item))] * 2 + [
        (2, " ".join(item)),
        (None, "什么是世界上最高的山峰"),
    ]
    benchmark = spark.createDataFrame(
        [*items, (3, None), (4, ""), (5, "again and again")], ITEM_SCHEMA
    )
    contaminated = [
        (100, " ,\n".join(item).upper()),
        (101, f"{long_text} {'-'.join(item)}"),
        *[(None, " ".join(item * 50))] * 2,
        (102, "问题：什么是世界上最高的山峰？"),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (100, long_text)]
    clean += [(50, " ".join(item[:10])), (51, " ".join(item[10:]))]
    docs = with_clashing_columns(
        documents(spark, contaminated + clean).selectExpr("*", "0 AS item_ids")
    )
    flags = decontamination.flag_contaminated(docs, benchmark).collect()
    actual = sorted(
        (row.doc_id or 0, row.item_ids) for row in flags if row.contaminated
    )
    assert actual == [(0, [1, 2]), (0, [1, 2]), (100, [1, 2]), (101, [1, 2]), (102, [])]
    assert len(flags) == len(contaminated + clean)
    decontaminated = decontamination.drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert {
        tuple(row) for row in decontaminated.select("doc_id", "text").collect()
    } == set(clean)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        flags
    )
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).collect() == []


def test_finds_very_long_and_heavily_repeated_items(spark):
    rng = Random(7)
    long_item = random_words(rng, 4000)
    short_item = random_words(rng, 30)
    benchmark = spark.createDataFrame(
        [(1, " ".join(long_item)), (2, " ".join(short_item))], ITEM_SCHEMA
    )
    texts = [
        random_words(rng, 99) + apply_random_edits(rng, long_item, 200),
        long_item[:2000],
        short_item * 10_000,
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = decontamination.find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "edits"
    )
    assert sorted(leaks.collect()) == [
        (0, 1, edit_distances_by_end(long_item, texts[0]).min()),
        (2, 2, 0),
    ]


def test_finds_long_item_with_replaced_or_missing_prefix(spark):
    rng = Random(9)
    item = random_words(rng, 3000)
    texts = [["other"] * 600 + item[600:], item[600:], ["other"] * 601 + item[601:]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = decontamination.find_leaks(
        docs, spark.createDataFrame([(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert sorted(leaks.select("doc_id", "edits").collect()) == [(0, 600), (1, 600)]


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name):
        rows = read_corpus_table(spark, sample_dir, table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "
            for row in rows
        }

    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    actual = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids")
    assert any(expected.values()) and dict(actual.collect()) == expected
