"""Streaming ingestion: parse and validate log lines, and deduplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.event_json import event_to_json
from tastemill.functions.log_paths import filter_month_lines
from tastemill.operators.parsing import parse_events, rejection_reason
from tastemill.schema import EVENT_SCHEMA, EVENT_FIELDS
from tastemill.streaming.job import StreamJob

_LINE_METADATA_COLUMNS = ("file_path", "line_no", "log_month")


class LogIngestion(StreamJob):
    """Ingests valid events from monthly logs, partitioned by month, and quarantines malformed lines.

    Both outputs are partitions of one file sink, so each line is parsed once and they commit
    atomically.
    """

    def read(self) -> DataFrame:
        """Return the valid events with their source file, line number and log month."""
        return self._outcome("event").select(*_LINE_METADATA_COLUMNS, *EVENT_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with the reason each failed to parse."""
        return self._outcome("quarantine").selectExpr(
            *_LINE_METADATA_COLUMNS, "fault AS reason", "line_text"
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        is_malformed = F.col("fault").isNotNull()
        return (
            parse_events(
                filter_month_lines(source).select(*_LINE_METADATA_COLUMNS, "line_text")
            )
            .filter(is_malformed | rejection_reason().isNull())
            .withColumn("line_text", F.when(is_malformed, F.col("line_text")))
            .withColumn(
                "outcome", F.when(is_malformed, "quarantine").otherwise("event")
            )
            .writeStream.format("parquet")
            .partitionBy("outcome", "log_month")
            .option("path", self._path("lines"))
        )

    def _outcome(self, outcome: str) -> DataFrame:
        schema = (
            f"file_path string, line_no bigint, line_text string, {EVENT_SCHEMA.toDDL()}, fault string, "
            "outcome string, log_month string"
        )
        lines = self.spark.read.schema(schema).parquet(self._path("lines"))
        return lines.filter(F.col("outcome") == outcome)


class EventDeduplicator(StreamJob):
    """Deduplicates events, regardless of how late the duplicates arrive.

    Duplicates must match on all 21 fields, so a correction with the same ID is kept. Events without
    an ID are always kept. The state is one SHA-256 digest per event, regardless of payload size.
    """

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self._path("events"))

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        events = source.select(*EVENT_FIELDS)
        deduplicated_events = (
            events.filter("event_id IS NOT NULL")
            .withColumn(
                "digest", F.unhex(F.sha2(event_to_json(write_nulls=False), 256))
            )
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        output_events = deduplicated_events.union(events.filter("event_id IS NULL"))
        return output_events.writeStream.format("parquet").option(
            "path", self._path("events")
        )
