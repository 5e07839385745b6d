"""Test leaf block parsing, the linear-chain CRF against brute force, and held-out page extraction."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm import html_extraction
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.crf import ChainModel, fit_chains, pair_marginals
from tastemill.llm.kernels.html_blocks import extract_leaf_blocks
from tests.llm.corpus import expected_article_text, sorted_rows, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, main_text string"


def score(labels, scores, transitions):
    steps = zip((0, *labels), labels, scores, strict=False)
    return sum(
        transitions[prev_label][label] + label * emission
        for prev_label, label, emission in steps
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "pages")


@pytest.fixture(scope="module")
def model(spark, sample):
    train_rows = [
        (row.html, expected_article_text(row.html))
        for row in sample.filter("page_id % 2 = 0").collect()
    ]
    labelled = spark.createDataFrame(
        [*train_rows, (None, "x"), ("<p>x", None), ("", "")], LABELLED_SCHEMA
    )
    return html_extraction.train(labelled, max_pages=60)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t move<p>next<br>line", ["a bold move", "next", "line"]),
        ("<div>before<p>inner</p>after</div>", ["before", "inner", "after"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;&copy 1 < 2",
            ["<b> &amp; éA © 1 < 2"],
        ),
        (
            '<p>a<script>if (x<y) t="</p>"</script>b<style>p{}</style><!-- <p>no -->c',
            ["abc"],
        ),
        (
            "<head><title>t</title><body><ul><li>one<li>two</ul></i></div>",
            ["one", "two"],
        ),
        (
            '<p title="a>b">x<span hidden>y<span>y</span>y</span>z<button>b</button>',
            ["xz"],
        ),
        (
            '<div style="display: none"><p>gone</p></div><TABLE><TR><TD>a<TD>b',
            ["a", "b"],
        ),
        (
            "<p>a <svg><g><text>x</text></g></svg><my-tag>b</my-tag><noscript><p>y",
            ["a b"],
        ),
        (f"<![odd]>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        ("", []),
    ],
    ids=range(10),
)
def test_extracts_leaf_blocks(page, blocks):
    assert extract_leaf_blocks(page)[0] == blocks


def test_extracts_ancestor_and_text_features():
    _, (features,) = extract_leaf_blocks(
        '<main><div id="userComments"><p><a href=x>A link.</a>'
    )
    expected = {
        "under=main",
        "within=article",
        "part=comment",
        "tag=p",
        "links=3",
        "sentence=True",
    }
    assert expected <= set(features)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    marginals = pair_marginals(scores, transitions, np.array([0, 1, 8, 11]))
    crf = ChainModel(
        {str(i): x for i, x in enumerate(scores.tolist())}, transitions.tolist()
    )
    for start, end in [(0, 1), (1, 8), (8, 11)]:
        paths = list(product((0, 1), repeat=end - start))
        weights = np.exp(
            [score(path, scores[start:end], transitions) for path in paths]
        )
        expected_marginals = weights @ np.array(paths) / weights.sum()
        assert marginals[start:end, :, 1].sum(axis=1) == pytest.approx(
            expected_marginals
        )
        best_path = crf.viterbi([[str(i)] for i in range(start, end)])
        assert best_path == list(paths[weights.argmax()])


def test_ambiguous_block_is_labelled_from_neighbours():
    rng, chains, labels = Random(0), [], []
    for _ in range(100):
        labels.append(
            [
                is_main
                for is_main in (False, True, False)
                for _ in range(rng.randint(4, 8))
            ]
        )
        chains.append(
            [["?" if rng.random() < 0.3 else str(label)] for label in labels[-1]]
        )
    predictions = fit_chains(chains, labels).viterbi(
        [[x] for x in "False ? False True ? True".split()]
    )
    assert predictions == [False, False, False, True, True, True]


def test_held_out_pages_are_extracted_exactly(sample, model):
    held_out = sample.filter("page_id % 2 = 1")
    actual = html_extraction.extract(held_out, model).select(
        "page_id", "text", "n_chars"
    )
    expected = [
        (row.page_id, text := expected_article_text(row.html), len(text))
        for row in held_out.collect()
    ]
    assert sorted_rows(actual.collect()) == sorted_rows(expected)


def test_handles_edge_case_pages(spark, model):
    def make_page(article):
        return (
            f"<html><body><nav><li><a href=/>Home</a></nav><article>{article}</article>"
        )

    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", make_page("<p>😀 twice.")),
        (None, "u", make_page("<p>😀 twice.")),
        (3, "u", make_page("<p><b>Never closed.<br>" * 30_000)),
        (4, "u", make_page("<p>Kept.") + "<div>" * 30_000 + "</span>" * 30_000),
    ]
    texts = [
        "",
        "",
        "😀 twice.",
        "😀 twice.",
        "\n".join(["Never closed."] * 30_000),
        "Kept.",
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr("*", "1 AS text")
    )
    actual = html_extraction.extract(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert sorted_rows(actual.collect()) == sorted_rows(expected)
    assert html_extraction.extract(pages.limit(0), model).collect() == []


def test_model_trained_on_empty_input_rejects_all_blocks(spark):
    model = html_extraction.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert model.viterbi(extract_leaf_blocks("<p>a<p>b")[1]) == [False, False]


def test_model_save_load_round_trip(spark, model, tmp_path):
    html_extraction.save_model(spark, model, str(tmp_path / "model.json"))
    assert html_extraction.load_model(spark, str(tmp_path / "model.json")) == model


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <!-- --> & &#x ; \" ' = / p svg title 9".split())
    )
)
def test_handles_malformed_markup(fragments):
    texts, features = extract_leaf_blocks("".join(fragments))
    assert all(texts) and len(texts) == len(features)


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<p a='", "</", "<script ", "<p>"])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert extract_leaf_blocks("kept" + opening * 200_000)[0] == ["kept"]
