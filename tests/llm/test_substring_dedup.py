"""Test relative Lempel-Ziv duplicate spans against a brute-force sliding-window search."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm.kernels.lempel_ziv import Factor, ReferenceIndex
from tastemill.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sorted_rows,
    random_words,
    with_clashing_columns,
    split_words,
)


def windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def reference_substring_dedup(rows, width):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(split_words(text), width):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for i, window in enumerate(windows(words, width)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_indices.update(range(i, i + width))
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(removed_indices)


def make_corpus():
    rng = Random(3)
    shared_words = random_words(rng, 60)
    base_words = random_words(rng, 300)
    long_doc = random_words(rng, 30_000)
    word_lists = [long_doc, long_doc[5000:21_000], base_words[:13], base_words[100:112]]
    word_lists += [
        random_words(rng, 20) + shared_words + random_words(rng, 5) for _ in range(150)
    ]
    word_lists += [
        apply_random_edits(rng, base_words, rng.randrange(12)) for _ in range(80)
    ]
    word_lists += [rng.choices("ab", k=120) for _ in range(30)]
    rng.shuffle(word_lists)
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -50))
    same_id_text = " ".join(random_words(rng, 40))
    null_id_text = " ".join(random_words(rng, 40))
    rows += [
        (900, same_id_text),
        (900, same_id_text),
        (900, f"other {same_id_text}"),
        (901, same_id_text),
        (901, same_id_text),
    ]
    return [
        *rows,
        (None, null_id_text),
        (902, null_id_text),
        (None, " ".join(base_words)),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"min_words": 13},
        {"min_words": 13, "shard_bytes": 30_000, "copies_per_block": 3},
        {"min_words": 2, "shard_bytes": 200_000, "copies_per_block": 20},
    ],
)
def test_span_removal_matches_reference(spark, settings):
    rows = make_corpus()
    docs_df = documents(spark, rows)
    deduped_rows = remove_duplicate_spans(
        docs_df, find_duplicate_spans(docs_df, **settings), "gone"
    ).collect()
    actual = ((row.doc_id, split_words(row.text), row.gone) for row in deduped_rows)
    assert sorted_rows(actual) == sorted_rows(
        reference_substring_dedup(rows, settings["min_words"])
    )


def test_removes_duplicate_passage_as_one_span_and_preserves_other_whitespace(spark):
    passage = " ".join(random_words(Random(1), 200))
    docs_df = documents(
        spark, [(1, f"a b {passage} c"), (2, f"x\n\ny {passage}\nz\n"), (3, None)]
    )
    spans_df = find_duplicate_spans(docs_df).select(
        "doc_id", "first_word", "n_words", "source_doc_id"
    )
    assert sorted_rows(spans_df.collect()) == [(2, 2, 200, 1)]
    deduped_df = remove_duplicate_spans(with_clashing_columns(docs_df))
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()][1:] == [
        "x\n\ny z\n",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, []), count_as="gone").collect() == []


def test_finds_match_across_factor_boundary():
    index = ReferenceIndex(3)
    index.add(list("abcd"), 1)
    index.add(list("cde"), 2)
    assert list(index.parse(list("abcde"))) == [Factor(0, 4, 1), Factor(2, 3, 2)]


@given(
    st.lists(st.text("ab", max_size=12)), st.text("ab", max_size=30), st.integers(1, 5)
)
def test_factors_and_novel_ranges_partition_windows(reference_texts, text, width):
    index = ReferenceIndex(width)
    for reference_text in reference_texts:
        index.add(list(reference_text), 0)
    factors = list(index.parse(list(text)))
    indexed_windows = {
        window
        for reference_text in reference_texts
        for window in windows(reference_text, width)
    }
    expected = [window in indexed_windows for window in windows(text, width)]
    actual = {}
    for start, length, _ in factors:
        actual |= dict.fromkeys(range(start, start + length - width + 1), True)
    for start, end in index.novel(len(text), factors):
        actual |= dict.fromkeys(range(start, end - width + 1), False)
    assert actual == dict(enumerate(expected))
