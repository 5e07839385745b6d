"""Test that WARC archives round-trip losslessly in chunks and are readable without this library."""

import gzip
import hashlib
import io
import re
import tracemalloc
from base64 import b32encode
from random import Random

import pytest
from pyspark.errors import PythonException

from tastemill.llm import queries, warc
from tastemill.llm.documents import read_corpus_table
from tastemill.llm.kernels.warc_records import read_chunks, write_chunks
from tests.llm.corpus import sorted_rows, random_text, with_clashing_columns

LONG_TEXT = random_text(Random(1), 30_000, "fr")
PAGES = [
    (1, "http://a.example/1", "<p>shared</p>"),
    (7, "http://a.example/7", "<p>shared</p>"),
    (7, "http://b.example/7", "<p>shared</p>"),
    (3, None, "<p>shared</p>"),
    (None, "http://a.example/none", "<p>shared</p>"),
    # Synthetic URL and payload that mimic WARC headers.
    (
        4,
        "http://a.example/x y\r\nWARC-Type: no",
        "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n",
    ),
    (5, "http://a.example/5", None),
    (6, "http://a.example/6", ""),
    (8, "http://a.example/8", LONG_TEXT),
    (2, "http://a.example/2", LONG_TEXT),
    (9, "http://a.example/9", "é" * 500),
    (10, "http://a.example/10", "twice 😀"),
    (10, "http://a.example/10", "twice 😀"),
]
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def expected_index(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        record_fields = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest(payload), *record_fields


def record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{record_id}>",
        *extra_headers,
    ]
    header_lines += [f"content-length: {len(block)}", "", ""]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return with_clashing_columns(df)


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "crawl é"
    assert warc.write_pages_to_archives(pages, str(path), chunk_bytes=777) == len(PAGES)
    return path


def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, folder):
    index_df = warc.build_page_index(warc.read_archives(spark, str(folder)))
    assert sorted_rows(index_df.select(*INDEX_COLUMNS).collect()) == sorted_rows(
        expected_index(PAGES)
    )
    assert all(row.digest_ok for row in index_df.collect())


def test_payloads_below_min_revisit_bytes_remain_responses(spark, pages, tmp_path):
    warc.write_pages_to_archives(pages, str(tmp_path / "crawl"), min_revisit_bytes=100)
    index_df = warc.build_page_index(warc.read_archives(spark, str(tmp_path / "crawl")))
    assert sorted_rows(index_df.select(*INDEX_COLUMNS).collect()) == sorted_rows(
        expected_index(PAGES, 100)
    )


def test_chunks_have_bounded_size_and_running_digest(spark, folder):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=1000)
    record_id = chunks_df.filter(warc.get_header("page-id") == "8").first().record_id
    payload = b""
    for chunk in (
        chunks_df.filter(chunks_df.record_id == record_id)
        .orderBy("chunk_number")
        .collect()
    ):
        assert chunk.chunk_number * 1000 == len(payload)
        payload += chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            digest(payload),
        )
        assert chunk.is_last == (payload == LONG_TEXT.encode())
    assert payload == LONG_TEXT.encode()


def test_output_conforms_to_warc_standard(folder):
    data = b"".join(gzip.decompress(path.read_bytes()) for path in folder.glob("*.gz"))
    bodies = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        body = data[:length].split(b"\r\n\r\n", 1)[1]
        data = data[length + 4 :]
        if fields["WARC-Type"] == "revisit":
            assert body == b"" and fields["WARC-Profile"] == warc.REVISIT_PROFILE
        bodies.append(body.decode())
    assert len(bodies) == len(PAGES) and set(bodies) == {
        html or "" for _, _, html in PAGES
    }


def test_shuffled_chunks_round_trip(spark, folder, tmp_path):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=500).drop("archive")
    warc.write_archives(chunks_df.repartition(5), str(tmp_path / "copy"))
    copy_df = warc.read_archives(spark, str(tmp_path / "copy"), chunk_bytes=500).drop(
        "archive"
    )
    assert sorted_rows(copy_df.collect()) == sorted_rows(chunks_df.distinct().collect())
    with pytest.raises(PythonException, match="missing"):
        warc.write_archives(
            chunks_df.filter("chunk_number != 3"), str(tmp_path / "broken")
        )
    assert not (tmp_path / "broken").exists()


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n\tmsgtype=response"
    data = record("warcinfo", "a", b"software: x\r\n\r\nmore")
    data += record(
        "response", "b", b"HTTP/1.0 200 OK\nA: b\n\nbody\n\nend", content_type_header
    )
    (tmp_path / "other.warc").write_bytes(data)
    chunks_df = warc.read_archives(spark, str(tmp_path)).select(
        warc.get_header("WARC-Type"), "data"
    )
    expected_payloads = {
        "warcinfo": b"software: x\r\n\r\nmore",
        "response": b"body\n\nend",
    }
    assert dict(chunks_df.collect()) == expected_payloads
    # Deliberately truncate the archive.
    (tmp_path / "torn.warc").write_bytes(data[:-8])
    with pytest.raises(PythonException, match="torn.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_streams_oversized_record_with_bounded_memory(tmp_path):
    source = io.BytesIO(gzip.compress(record("resource", "big", bytes(64 * 2**20)), 1))
    tracemalloc.start()
    with (tmp_path / "copy.warc.gz").open("wb") as sink:
        chunks = (
            chunk
            for chunk, *_ in read_chunks(io.BufferedReader(source), warc.CHUNK_BYTES)
        )
        assert write_chunks(sink, chunks) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20


def test_empty_input_produces_empty_index(spark, pages, tmp_path):
    assert warc.write_pages_to_archives(pages.limit(0), str(tmp_path / "none")) == 0
    assert (
        warc.build_page_index(
            warc.read_archives(spark, str(tmp_path / "none"))
        ).collect()
        == []
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    index_df = queries.archived_pages(spark, sample_dir).select(*INDEX_COLUMNS)
    assert sorted_rows(index_df.collect()) == sorted_rows(expected_index(pages))
