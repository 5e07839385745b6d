"""Read and write WARC archives as a table of record chunks.

Each record is a sequence of rows keyed by ``record_id`` and ``chunk_number``, with at most
``CHUNK_BYTES`` of payload per row. Reads and writes stream these rows, so no task or row ever
holds an entire oversized record. Tasks open the archives through PyArrow file systems.
"""

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from posixpath import join

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.kernels.warc_records import Chunk, read_chunks, write_chunks
from tastemill.llm.tasks import arrow_schema, list_files, resolve_uri, whole_file
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.sources import files
from tastemill.sources.workspace import checkpoint

CHUNK_BYTES = 64 * 2**10
CHUNKS_SCHEMA = (
    "record_id string, chunk_number int, is_last boolean, data binary, "
    "headers array<struct<name: string, value: string>>, http_head binary, "
    "bytes_so_far long, digest_so_far string, archive string"
)
BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 1024
# Values defined by the WARC standard and RFC 4648.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` as ``CHUNKS_SCHEMA`` rows.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative through the end of each
    chunk, so the last chunk's values describe the full payload. The first and last chunks carry
    ``headers`` and ``http_head``, which is not part of the payload.

    An empty payload produces one empty chunk, and a folder without archives produces no rows. A
    corrupt or truncated archive fails the read with an error that names the file.
    """
    schema = arrow_schema(CHUNKS_SCHEMA)

    def read_archive(uri: str) -> Iterator[tuple]:
        fs, path = resolve_uri(uri)
        with io.BufferedReader(
            fs.open_input_stream(path, compression=None), 2**20
        ) as stream:
            try:
                for chunk, length, digest in read_chunks(stream, chunk_bytes):
                    yield *chunk, length, digest, uri
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["uri"].to_pylist())
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(read_archive, uris)):
            rows.append(row)
            buffered_bytes += len(row[Chunk._fields.index("data")])
            if buffered_bytes >= BATCH_BYTES or len(rows) == BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return list_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        read_partition, CHUNKS_SCHEMA
    )


def write_archives(chunks: DataFrame, folder: str) -> int:
    """Write chunks, given in any order, to archives in ``folder`` and return the record count.

    Chunks are deduplicated. A missing chunk fails the write and leaves ``folder`` unchanged. After
    a successful write, the previous contents are kept under a sibling ``_superseded`` folder.
    """
    keys = ["record_id", "chunk_number"]
    sorted_chunks = (
        chunks.repartition("record_id").dropDuplicates(keys).sortWithinPartitions(keys)
    )
    return _write_sorted_chunks(sorted_chunks, folder)


def write_pages_to_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response, and the others become revisits of it. Null ids sort lowest, and rows tied
    for the largest id are all responses. Rows that match on all three columns produce identical
    records with the same record id.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Whitespace in a url
    is escaped. Other columns are ignored. Empty input produces a folder with no archives.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
    )
    records = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("length"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("record_id", _build_uuid_urn("page_id", "url", "sha1"))
    canonical_page = F.max(F.struct("page_id", "record_id", "url"))
    originals = (
        records.filter(F.col("length") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(canonical_page.alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    is_original = F.expr("original.page_id = page_id OR original.record_id = record_id")
    original = F.when(is_original, None).otherwise(F.col("original"))
    stored_bytes = F.when(F.col("original").isNull(), F.col("length")).otherwise(0)
    warc_records = (
        lookup(records, broadcast_if_small(originals), ["sha1"], "left")
        .withColumn("original", original)
        .withColumn("stored_bytes", stored_bytes)
        .withColumn(
            "http_head", F.format_string(HTTP_HEADER_TEMPLATE, "length").cast("binary")
        )
        .withColumn("headers", _build_page_headers(captured_at or datetime.now(UTC)))
    )
    return _write_sorted_chunks(_split_into_chunks(warc_records, chunk_bytes), folder)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the payload length and digest computed on read.

    A revisit takes these values from the response it references, whose page id is ``refers_to``.
    They are null if that response is not in ``chunks``. ``digest_ok`` indicates whether the
    computed digest matches the one declared in the record.
    """
    records = checkpoint(
        chunks.filter(
            F.col("is_last") & get_header("WARC-Type").isin("response", "revisit")
        ).select(
            "record_id",
            get_header("Page-ID").try_cast("long").alias("page_id"),
            get_header("WARC-Type").alias("record_type"),
            get_header("WARC-Target-URI").alias("url"),
            get_header("WARC-Refers-To").alias("original_id"),
            get_header("WARC-Payload-Digest").alias("declared"),
            F.struct("bytes_so_far", "digest_so_far").alias("payload"),
            (F.col("chunk_number") + 1).alias("n_chunks"),
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response)
    originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("payload").alias("payload")
    )
    revisits = records.filter(~is_response).drop("payload")
    revisits = lookup(revisits, originals, ["original_id"], "left")
    digest = F.col("payload.digest_so_far")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        *("record_type", "refers_to", "url", "record_id", "n_chunks"),
        (F.col("declared") == F.concat(F.lit("sha1:"), digest)).alias("digest_ok"),
    )


def get_header(name: str) -> Column:
    """Return the first value of a WARC header (case-insensitive) for chunks that carry headers."""
    matches = F.filter("headers", lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _build_page_headers(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + F.col("stored_bytes").cast("long"),
    }
    fields = (
        F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in headers.items()
    )
    return F.filter(F.array(*fields), lambda field: field["value"].isNotNull())


def _build_uuid_urn(*columns: str) -> Column:
    digest = F.md5(F.to_json(F.struct(*columns)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert every ten hex digits to eight base32 digits, mapping Spark's 0-V to RFC 4648."""
    groups = (
        F.lpad(F.conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last = F.greatest(F.ceil(F.col("stored_bytes") / chunk_bytes) - 1, F.lit(0)).cast(
        "int"
    )
    chunk_number = F.col("chunk_number")
    chunk_size = F.least(F.lit(chunk_bytes), F.col("stored_bytes"))
    return records.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), last))
    ).withColumns(
        {
            "is_last": chunk_number == last,
            "data": F.col("payload").substr(chunk_number * chunk_bytes + 1, chunk_size),
            "headers": F.when(chunk_number == 0, F.col("headers")),
        }
    )


def _write_sorted_chunks(chunks: DataFrame, folder: str) -> int:
    """Write one archive per partition. Each record's chunks must be contiguous and in order."""
    spark = chunks.sparkSession
    with files.replacing(spark, folder) as staging_dir:
        staging_uri = files.uri(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(map(_iter_chunks, batches))
            if first_row := next(rows, None):
                filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
                with whole_file(join(staging_uri, filename)) as stream:
                    record_count = write_chunks(stream, chain([first_row], rows))
                yield pa.record_batch({"records": [record_count]})

        partition_counts = chunks.select(*Chunk._fields).mapInArrow(
            write_partition, "records long"
        )
        record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
        files.create_text(spark, join(staging_dir, "_SUCCESS"), "")
    return record_count


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
    for start in range(0, len(batch), BATCH_ROWS):
        for row in batch[start : start + BATCH_ROWS].to_pylist():
            fields = [
                (field["name"], field["value"]) for field in row.pop("headers") or ()
            ]
            yield Chunk(headers=fields, **row)
