"""Read lines from text files verbatim, regardless of file extension.

Spark's text reader strips a leading byte-order mark (BOM) and infers compression from the file
extension. This module checks the first bytes of each file and falls back to PyArrow for the rare
files that Spark would misread.
"""

import io
import logging
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from math import ceil
from posixpath import splitext
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop's default LocalFileSystem cannot open names containing a colon; RawLocalFileSystem can.
READER_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Maps each file extension to its compression codec and magic bytes.
COMPRESSIONS = {
    ".gz": ("gzip", b"\x1f\x8b"),
    ".bz2": ("bz2", b"BZh"),
    ".zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}
FILES_PER_TASK = 500


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each file's ``uri``, ``size`` and ``modified`` time without opening it."""
    files_df = spark.read.format("binaryFile").options(**READER_OPTIONS).load(path)
    return files_df.selectExpr(
        "_metadata.file_path uri", "length size", "modificationTime modified"
    )


def read_text_files(
    spark: SparkSession, path: str, uris: Sequence[str] | None = None
) -> DataFrame:
    """Read ``uri`` and ``line_text`` for each line under ``path``, optionally only from ``uris``."""
    text_df = spark.read.options(**READER_OPTIONS).text(path)
    lines = text_df.selectExpr("_metadata.file_path AS uri", "value AS line_text")
    if uris is None:
        uris = [uri.replace(":///", ":/", 1) for uri in text_df.inputFiles()]
    else:
        lines = lines.filter(_uri_filter(uris))
    if not (fallback_uris := _find_files_needing_raw_read(spark, uris)):
        return lines
    raw_lines = _distribute_uris(spark, fallback_uris, 1).mapInArrow(
        _read_raw_lines, "uri string, line_text binary"
    )
    return lines.filter(~_uri_filter(fallback_uris)).union(
        raw_lines.selectExpr("uri", "string(line_text)")
    )


def _uri_filter(uris: Sequence[str]) -> Column:
    """Build a predicate that Spark pushes down to the file listing, so only ``uris`` are opened."""
    return F.col("uri").isin(list(uris))


def _distribute_uris(
    spark: SparkSession, uris: Sequence[str], files_per_task: int
) -> DataFrame:
    return spark.createDataFrame(pa.table({"uri": uris})).repartition(
        ceil(len(uris) / files_per_task)
    )


def _find_files_needing_raw_read(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return the URIs of the files that Spark would misread.

    Lists of up to ``FILES_PER_TASK`` files are checked on the driver, without a Spark job.
    """
    try:
        for uri in uris[:1]:
            _needs_raw_read(uri)
    except (pa.ArrowInvalid, OSError) as error:
        logger.warning(
            "byte-order marks are dropped, as PyArrow cannot open the files: %s", error
        )
        return []
    if len(uris) <= FILES_PER_TASK:
        return list(filter(_needs_raw_read, uris))

    @F.arrow_udf("boolean")
    def needs_raw_read_udf(uri_batch: pa.Array) -> pa.Array:
        return pa.array(map(_needs_raw_read, uri_batch.to_pylist()), pa.bool_())

    # Mark the UDF as nondeterministic so that the filter is not pushed below the repartition.
    fallback_df = _distribute_uris(spark, uris, FILES_PER_TASK).filter(
        needs_raw_read_udf.asNondeterministic()("uri")
    )
    return fallback_df.toArrow()["uri"].to_pylist()


def _open(uri: str) -> tuple[pa.NativeFile, bool]:
    """Return a file's input stream and whether its extension wrongly indicates compression."""
    fs, path = FileSystem.from_uri(quote(uri, safe=":/%@"))
    compression, magic = COMPRESSIONS.get(splitext(path)[1], (None, b""))
    if compression:
        with fs.open_input_stream(path, compression=None) as raw_stream:
            if raw_stream.read(len(magic)) != magic:
                return fs.open_input_stream(path, compression=None), True
    return fs.open_input_stream(path, compression=compression), False


def _needs_raw_read(uri: str) -> bool:
    stream, has_wrong_extension = _open(uri)
    with stream:
        return has_wrong_extension or stream.read(len(BOM_UTF8)) == BOM_UTF8


def _read_raw_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each file's lines as unvalidated bytes, splitting on CR, LF or CRLF as Spark does."""
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with io.TextIOWrapper(_open(uri)[0], "latin-1") as reader:
            while lines := reader.readlines(2**22):
                raw_lines = [
                    line.removesuffix("\n").encode("latin-1") for line in lines
                ]
                yield pa.record_batch(
                    {"uri": [uri] * len(raw_lines), "line_text": raw_lines}
                )
