"""Test batch word splitting, the word cache, and joining annotations back to documents."""

from functools import partial
from random import Random
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_annotations,
    exclude_by_key,
    drop_exact_duplicates,
)
from tastemill.llm.kernels import words as words_module
from tastemill.llm.kernels.words import WordCache, EncodedWords, split_batch_by_bytes
from tastemill.llm.vocabularies import Vocabulary
from tastemill.operators.joins import broadcast_if_small
from tests.llm.corpus import documents, sorted_rows, split_words
from tests.support.compare import get_physical_plan


@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aé😀")))
def test_splits_words_on_ascii_whitespace(texts):
    words = EncodedWords(pa.array(["skipped", *texts], pa.string())[1:])
    flat_words = words.distinct.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [split_words(text) for text in texts]


def test_splits_batches_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(words_module, "BATCH_BYTES", 10)
    texts = ["abc", "", "x" * 35, "de", "fghijklm", "n"]
    batch = pa.record_batch({"text": texts})
    parts = [part["text"].to_pylist() for part in split_batch_by_bytes(batch, "text")]
    assert parts == [["abc", "", "x" * 35], ["de"], ["fghijklm", "n"]]


def test_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(words_module, "CACHE_BYTES", 2000)
    miss_counts = []
    cache = WordCache(
        lambda words: miss_counts.append(len(words)) or pc.utf8_upper(words)
    )
    for start in (0, 0, 30, 300, 0, 320):
        words = [f"w{i}" for i in range(start, start + 100)]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert miss_counts[1:4] == [100, 0, 30]
    assert miss_counts[-1] > 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_word_encoding(name):
    rng = Random(0)
    # Characters that Unicode normalisation composes, reorders, expands or treats as whitespace.
    edge_case_chars = [
        *"aE'İẞΣ\u0301\u0323\u0344\u0f73\ufb2c\u1100\u1161\u212b\xa0\u2000\x85\0😀"
    ]
    alphabets = (
        [*edge_case_chars, "<|endoftext|>"],
        [chr(code) for code in range(0x21, 0xD800)],
    )
    words = ["".join(rng.choices(alphabets[i % 2], k=1 + i % 7)) for i in range(20_000)]
    vocabulary = Vocabulary.read(name)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    expected_ids = [
        tokenizer.encode(f" {word}", add_special_tokens=False).ids for word in words
    ]
    assert vocabulary.word_encoder()(pa.array(words)).to_pylist() == expected_ids


def test_per_word_encoding_matches_full_text_encoding():
    rng = Random(1)
    vocabulary = Vocabulary.read("word_bpe_49k.json")
    fragments = [
        *punctuation,
        *"aéstZ1 \n\u0338\u0301",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    fragments += ["a"] * 20
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(10_000)]
    encodings = Tokenizer.from_buffer(vocabulary.content).encode_batch(
        texts, add_special_tokens=False
    )
    assert vocabulary.text_encoder()(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in encodings
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_keyed_texts(docs_df).first().text == "a\ufffdb"


def test_drop_exact_duplicates_keeps_one_row_per_id_and_text(spark):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (1, "b", "z"),
        (None, None, "n"),
        (None, None, "n"),
    ]
    deduped_rows = drop_exact_duplicates(
        documents(spark, rows, ", row string")
    ).collect()
    assert sorted_rows(deduped_rows) == sorted_rows(
        [(1, "a", "x"), (1, "b", "z"), (None, None, "n")]
    )


def test_annotations_join_correctly_without_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    never_broadcast = partial(broadcast_if_small, limit_bytes=0)
    monkeypatch.setattr("tastemill.llm.documents.broadcast_if_small", never_broadcast)
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "a"), (None, None)]
    )
    annotations_df = (
        select_keyed_texts(docs_df).filter("text = 'a'").groupBy(*DOCUMENT_KEY).count()
    )
    joined_df = join_annotations(
        docs_df, annotations_df, lambda annotation: {"copies": annotation["count"]}
    )
    expected = [
        (1, "a", 1),
        (1, "b", None),
        (None, "a", 2),
        (None, "a", 2),
        (None, None, None),
    ]
    assert sorted_rows(joined_df.collect()) == sorted_rows(expected)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sorted_rows(
        exclude_by_key(docs_df, annotations_df).collect()
    ) == sorted_rows([(1, "b"), (None, None)])
