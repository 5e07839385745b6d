"""Storage layout shared by the three batch jobs for their inputs and outputs.

::

    <root>/Logs/v1/20YY/MM/**    raw log files, as delivered
    <root>/YYMM.log              a month's consolidated log lines
    <root>/YYMMratings.log       the month's valid events with ratings, as JSON lines
    <root>/quarantine/YYMM       the month's malformed lines
    <root>/recommendationDB      the four collections
    <root>/intake                streaming ingestion tables and checkpoints
    <root>/run_metrics           one report per completed stage

Logs are written as directories of part files. A single file of the same name can also be read.
"""

import re
from collections.abc import Iterable
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.event_json import event_fields_sql, event_to_json
from tastemill.functions.log_paths import (
    MONTH_PATTERN,
    RAW_LOG_FOLDER,
    YEAR_PATTERN,
    is_hidden,
    filter_month_lines,
)
from tastemill.functions.times import as_utc
from tastemill.schema import TABLE_SCHEMAS, json_schema
from tastemill.sources import files
from tastemill.sources.collections import DATABASE, DocumentStore, open_document_store
from tastemill.sources.tables import empty_table, file_stream
from tastemill.sources.text_files import READER_OPTIONS, list_files, read_text_files

# Log name suffixes and the encoding of archived rated logs.
LOG_SUFFIX = ".log"
RATED_SUFFIX = "ratings"
ARCHIVE_ENCODING = "ISO-8859-1"

_COVERAGE_PATH = "_covered/files"
_COVERAGE_SCHEMA = "file_path string, size bigint, delivered_at timestamp_ntz"


def is_month(text: str) -> bool:
    """Return whether ``text`` is a month in ``YYMM`` format."""
    return re.fullmatch(f"{YEAR_PATTERN}(?:{MONTH_PATTERN})", text) is not None


def check_month(text: str) -> None:
    """Raise ``ValueError`` unless ``text`` is a month in ``YYMM`` format."""
    if not is_month(text):
        raise ValueError(f"a month is written YYMM, such as 2411; got {text!r}")


class LogRoot:
    """Reads and writes the logs under a root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def log_path(self, name: str) -> str:
        """Return the path for a log name such as ``2411`` or ``2411ratings``."""
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"a log's name is one plain word, such as 2411; got {name!r}"
            )
        return join(self.path, name + LOG_SUFFIX)

    def quarantine_path(self, name: str) -> str:
        """Return the quarantine path for a log's malformed lines."""
        return join(self.path, "quarantine", name)

    def intake_path(self) -> str:
        """Return the directory for streaming ingestion tables and checkpoints."""
        return join(self.path, "intake")

    def collections(self) -> DocumentStore:
        """Open the configured document store, falling back to the collections under this root."""
        return open_document_store(self.spark, join(self.path, DATABASE))

    def raw_months(self) -> list[str]:
        """List the months that have a raw log directory."""
        raw_dir = join(self.path, RAW_LOG_FOLDER)
        years = [
            year
            for year in files.list_children(self.spark, raw_dir)
            if re.fullmatch("20..", year)
        ]
        months = (
            year[2:] + month
            for year in years
            for month in files.list_children(self.spark, join(raw_dir, year))
        )
        return [month for month in months if is_month(month)]

    def rated_months(self) -> list[str]:
        """List the months that have a rated log."""
        suffix = RATED_SUFFIX + LOG_SUFFIX
        log_names = (
            name
            for name in files.list_children(self.spark, self.path)
            if name.endswith(suffix)
        )
        return list(filter(is_month, (name.removesuffix(suffix) for name in log_names)))

    def read_raw_month(self, month: str) -> DataFrame:
        """Recursively read ``line_text`` from the non-hidden files in a month's directory."""
        check_month(month)
        month_dir = join(self.path, RAW_LOG_FOLDER, f"20{month[:2]}", month[2:])
        lines = read_text_files(self.spark, month_dir)
        # Spark skips most hidden paths automatically, but not those of the form "_name=value".
        return lines.filter(~is_hidden(_relative_path(self.spark, self.path))).select(
            "line_text"
        )

    def raw_files(self) -> DataFrame:
        """List each raw file's ``uri``, ``file_path``, ``size`` and ``delivered_at`` (mtime)."""
        files_df = list_files(self.spark, join(self.path, RAW_LOG_FOLDER))
        delivered_at = as_utc(F.col("modified")).alias("delivered_at")
        return files_df.select("uri", self._file_path(), "size", delivered_at)

    def read_raw(self, files_df: DataFrame) -> DataFrame:
        """Read ``file_path`` and ``line_text``, opening only the given subset of ``raw_files``."""
        uris = files_df.select("uri").toArrow()["uri"].to_pylist()
        lines = read_text_files(self.spark, join(self.path, RAW_LOG_FOLDER), uris)
        return lines.select(self._file_path(), "line_text")

    def stream_raw_lines(self) -> DataFrame:
        """Stream lines from raw files as they arrive, using the ``log_lines`` schema.

        ``delivered_at`` is the file's modification time. ``line_no`` is null, because a task
        reading a split from the middle of a file cannot determine it.
        """
        reader = file_stream(self.spark).options(**READER_OPTIONS)
        return reader.text(join(self.path, RAW_LOG_FOLDER)).select(
            self._file_path("_metadata.file_path"),
            F.lit(None).cast("bigint").alias("line_no"),
            as_utc(F.col("_metadata.file_modification_time")).alias("delivered_at"),
            F.col("value").alias("line_text"),
        )

    def read_log(self, name: str) -> DataFrame:
        """Read a log's lines as ``line_text``."""
        return read_text_files(self.spark, self.log_path(name)).select("line_text")

    def read_archived_log(self, name: str) -> DataFrame:
        """Read a log's lines as ``line_text``, decoding them with ``ARCHIVE_ENCODING``."""
        line_bytes = F.col("line_text").cast("binary")
        return self.read_log(name).select(
            decode_archived(line_bytes).alias("line_text")
        )

    def write_log(self, name: str, lines: DataFrame) -> None:
        """Overwrite a log with the single text column of ``lines``."""
        with files.replacing(self.spark, self.log_path(name)) as staging_path:
            lines.write.text(staging_path)

    def read_rated_log(self, name: str) -> DataFrame:
        """Read a rated log as typed events, failing on malformed records to avoid data loss."""
        records = self.spark.read.json(
            self.log_path(name), json_schema(), mode="FAILFAST"
        )
        return records.selectExpr(*event_fields_sql())

    def write_rated_log(self, name: str, events: DataFrame) -> None:
        """Overwrite a rated log with ``events``, as UTF-8 JSON lines with explicit nulls."""
        self.write_log(name, events.select(event_to_json(write_nulls=True)))

    def read_rated_months(self, months: Iterable[str]) -> DataFrame:
        """Read typed events with their ``log_month``, skipping months that have no rated log."""
        paths = (self.log_path(month + RATED_SUFFIX) for month in months)
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_table(self.spark, TABLE_SCHEMAS["rated_events"])
        records = self.spark.read.json(existing_paths, json_schema(), mode="FAILFAST")
        month = _relative_path(self.spark, self.path, "_metadata.file_path").substr(
            1, len("YYMM")
        )
        return records.withColumn("log_month", month).selectExpr(
            *event_fields_sql(), "log_month"
        )

    def write_rated_months(
        self, events: DataFrame, months: Iterable[str], coverage_df: DataFrame
    ) -> None:
        """Overwrite several months' rated logs in one pass, partitioning events by ``log_month``.

        ``coverage_df`` lists the source files. Each month's list is stored inside its log
        directory, so the two are published atomically.
        """
        lines = events.select("log_month", event_to_json(write_nulls=True))
        with files.staging(self.spark, self.path) as staging_path:
            lines.write.partitionBy("log_month").text(join(staging_path, "logs"))
            coverage_df.write.partitionBy("log_month").parquet(
                join(staging_path, "files")
            )
            for month in months:
                log_dir, coverage_dir = (
                    join(staging_path, subdir, f"log_month={month}")
                    for subdir in ("logs", "files")
                )
                files.publish(self.spark, coverage_dir, join(log_dir, _COVERAGE_PATH))
                files.publish(self.spark, log_dir, self.log_path(month + RATED_SUFFIX))

    def covering_months(self) -> list[str]:
        """List the months whose rated log has a coverage table of its source files."""
        months = self.rated_months()
        return [
            month for month in months if files.exists(self.spark, self._coverage(month))
        ]

    def covered_files(self) -> DataFrame:
        """Return the source files recorded in the coverage tables, with their ``log_month``."""
        if paths := [self._coverage(month) for month in self.covering_months()]:
            return filter_month_lines(
                self.spark.read.schema(_COVERAGE_SCHEMA).parquet(*paths)
            )
        return filter_month_lines(empty_table(self.spark, _COVERAGE_SCHEMA))

    def _coverage(self, month: str) -> str:
        return join(self.log_path(month + RATED_SUFFIX), _COVERAGE_PATH)

    def _file_path(self, uri_col: str = "uri") -> Column:
        return _url_decode_path(_relative_path(self.spark, self.path, uri_col)).alias(
            "file_path"
        )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``file_name`` and decoded ``line_text`` from the rated logs in ``archive_dir``."""
    # The reader does not validate the bytes, so they can be decoded afterwards.
    lines = read_text_files(spark, archive_dir)
    file_name = F.substring_index(_relative_path(spark, archive_dir), "/", 1)
    return lines.select(
        _url_decode_path(file_name).alias("file_name"),
        decode_archived(F.col("line_text").cast("binary")).alias("line_text"),
    )


def decode_archived(line_bytes: Column) -> Column:
    """Decode an archived line as ISO-8859-1, even if its bytes are also valid UTF-8."""
    return F.decode(line_bytes, ARCHIVE_ENCODING)


def _url_decode_path(path: Column) -> Column:
    """URL-decode a path, preserving plus signs, which do not represent spaces in paths."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _relative_path(spark: SparkSession, base_dir: str, uri_col: str = "uri") -> Column:
    """Return the URL-encoded path of each row's source file, relative to ``base_dir``."""
    components = re.findall("[^/]+", files.uri(spark, base_dir))
    return F.regexp_replace(uri_col, f"^(?:[^/]++/++){{{len(components)}}}", "")
