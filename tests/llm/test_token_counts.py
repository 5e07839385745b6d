"""Test the block-wise EOS token scan against a sequential scan of each file."""

from urllib.parse import unquote

import numpy as np
import pytest

from tastemill.llm import token_counts
from tests.llm.corpus import sorted_rows

EOS_TOKEN_ID = 513


def reference_document_lengths(file_name, token_ids):
    start = doc_index = 0
    for offset, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 16), (4, 50), (2, 2**21)])
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, monkeypatch, id_bytes, block_tokens
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_GROUP", 3)
    rng = np.random.default_rng(0)
    ids_by_file = {
        "mêlée 1.bin": rng.choice([EOS_TOKEN_ID, 1, 2, 3, 60_000], 700).tolist(),
        "long.bin": [
            EOS_TOKEN_ID,
            *[7] * 500,
            EOS_TOKEN_ID,
            EOS_TOKEN_ID,
            *[7] * 200,
            EOS_TOKEN_ID,
        ],
        "edges.bin": [*[7] * 15, EOS_TOKEN_ID, EOS_TOKEN_ID, *[7] * 14, EOS_TOKEN_ID],
        "open.bin": [*[7] * 64],
        # The EOS token's two bytes must not match when split across adjacent token ids.
        "halves.bin": [256, 2, 256, 2, EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")
    lengths_df = token_counts.document_lengths(
        spark, str(tmp_path), EOS_TOKEN_ID, id_bytes, block_tokens=block_tokens
    )
    actual = [
        (unquote(uri.rpartition("/")[2]), *rest) for uri, *rest in lengths_df.collect()
    ]
    expected = [
        row
        for name, ids in ids_by_file.items()
        for row in reference_document_lengths(name, ids)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    totals_df = (
        token_counts.file_totals(lengths_df)
        .filter("uri RLIKE '/(long|open).bin'")
        .drop("uri")
    )
    assert sorted_rows(totals_df.collect()) == [(1, 64, 64, True), (4, 700, 500, False)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        token_counts.document_lengths(spark, str(tmp_path), EOS_TOKEN_ID).collect()
        == []
    )


def test_rejects_truncated_file_and_out_of_range_eos_id(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="torn.bin ends in the middle of an id"):
        token_counts.document_lengths(spark, str(tmp_path), EOS_TOKEN_ID)
    with pytest.raises(ValueError, match="not an id of 2 bytes"):
        token_counts.document_lengths(spark, str(tmp_path), 2**16)
