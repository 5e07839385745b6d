"""Test SimHash fingerprints, the Gray-order index and clustering against all-pairs comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tastemill.llm import queries, simhash
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.gray_index import GrayIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_words,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(codes, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (next_labels := np.where(adjacency, labels, len(codes)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def reference_components(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    codes = [reference_fingerprint(text) for _, text in rows]
    component_ids = [rows[root][0] for root in reference_component_roots(codes, 4)]
    return list(zip((doc_id for doc_id, _ in rows), codes, component_ids, strict=True))


def clustered_fingerprints(rng):
    """Generate random fingerprints, a dense cluster and chains with steps near the threshold."""

    def random_bit_mask(count, bits=64):
        return sum(1 << bit for bit in rng.sample(range(bits), count))

    centre = rng.getrandbits(64)
    codes = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1, 2**63, 2**63 - 1]
    codes += [centre ^ random_bit_mask(rng.randint(3, 9), 40) for _ in range(700)]
    for _ in range(600):
        codes.append(codes[-1] ^ random_bit_mask(rng.choice([2, 4, 4, 4, 4, 5])))
    return sorted(set(codes))


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_gray_index_matches_brute_force_hamming_search(count):
    codes = np.array(clustered_fingerprints(Random(count)), np.uint64)
    batches = GrayIndex(codes[:count]).search(codes, np.full(len(codes), count), 5)
    pairs = sorted(
        pair for batch in batches for pair in np.column_stack(batch).tolist()
    )
    assert (
        pairs
        == np.argwhere(np.bitwise_count(codes[:, None] ^ codes[:count]) <= 5).tolist()
    )


@pytest.mark.parametrize(
    ("distance", "page_size", "keys_per_page"),
    [(4, 10_000, 4), (4, 40, 4), (4, 100, 10_000), (2, 70, 4), (0, 100, 4)],
)
def test_clustering_preserves_edges_across_pages_and_tables(
    spark, monkeypatch, distance, page_size, keys_per_page
):
    monkeypatch.setattr(simhash, "KEYS_PER_PAGE", keys_per_page)
    signed_codes = np.sort(
        np.array(clustered_fingerprints(Random(0)), np.uint64).view(np.int64)
    )
    df = spark.createDataFrame(
        [(code,) for code in signed_codes.tolist() * 2], "fingerprint long"
    )
    roots = signed_codes[
        reference_component_roots(signed_codes.view(np.uint64), distance)
    ]
    expected = np.column_stack([signed_codes, roots])[signed_codes != roots].tolist()
    clusters_df = simhash.cluster_fingerprints(df, distance, page_size)
    assert sorted_rows(clusters_df.collect()) == sorted_rows(expected)


def test_groups_match_reference_on_edge_cases(spark):
    rng = Random(2)
    base_words = random_words(rng, 400)
    texts = [" ".join(apply_random_edits(rng, base_words, i // 4)) for i in range(60)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, texts[9].upper(), random_text(rng, 70_000)], -5
        )
    )
    rows += [
        rows[20],
        (rows[20][0], "same id"),
        (None, texts[0]),
        (None, "no id at all"),
    ]
    groups = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted_rows(actual) == sorted_rows(reference_components(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(Random(seed), 100) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (9, text_b),
        (9, text_b.upper()),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, text_c), (7, None), (8, "")])
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.select("doc_id").collect()) == sorted_rows(
        [(2,), (9,), (None,), (7,)]
    )
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_near_duplicates_match_reference_on_sample_data(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in reference_components(rows)
    ]
    assert sorted_rows(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sorted_rows(expected)
