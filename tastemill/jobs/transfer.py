"""Import and export events and documents between JSON files and typed tables."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.event_json import event_to_json
from tastemill.operators.archive import validate_archived_lines
from tastemill.schema import EVENT_FIELDS
from tastemill.sources import files
from tastemill.sources.collections import DocumentStore, read_exported_documents
from tastemill.sources.logs import read_archive
from tastemill.sources.tables import write_table
from tastemill.sources.workspace import scratch_table


def import_archive(spark: SparkSession, archive_dir: str, output_dir: str) -> DataFrame:
    """Load a directory of ISO-8859-1 rated logs into the typed table ``events``, and return it.

    Lines that are not valid, rated events go to the ``quarantine`` table in ``output_dir``.
    """
    is_rejected = F.col("reason").isNotNull()
    with scratch_table(
        validate_archived_lines(read_archive(spark, archive_dir))
    ) as validated_df:
        quarantine_df = validated_df.filter(is_rejected).select(
            "file_name", "reason", "line_text"
        )
        write_table(quarantine_df, join(output_dir, "quarantine"))
        valid_df = validated_df.filter(~is_rejected).select("file_name", *EVENT_FIELDS)
        return write_table(valid_df, join(output_dir, "events"))


def import_documents(
    spark: SparkSession, export_dir: str, store: DocumentStore
) -> None:
    """Append documents from exported collections to ``store``, preserving ids and timestamps."""
    store.append(read_exported_documents(spark, export_dir))


def export_events(events: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the events as JSON lines, partitioned by month, omitting null fields.

    Returns the ``log_month`` and ``json_text`` of every written line.
    """
    spark = events.sparkSession
    lines_df = events.select("log_month", event_to_json(write_nulls=False))
    with files.replacing(spark, path) as staging_path:
        lines_df.write.partitionBy("log_month").text(staging_path)
    exported_df = spark.read.schema("json_text string, log_month string").text(path)
    return exported_df.select("log_month", "json_text")
