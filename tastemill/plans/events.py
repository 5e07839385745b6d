"""Queries that read, validate, convert and merge raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.date_blocks import with_repaired_date_blocks
from tastemill.functions.event_json import extract_event_id
from tastemill.functions.events import with_flattened_fields
from tastemill.functions.log_paths import filter_month_lines
from tastemill.jobs.merges import merge_deliveries
from tastemill.jobs.transfer import export_events
from tastemill.operators.parsing import (
    parse_events,
    parse_hand_edited_events,
    filter_parseable_lines,
)
from tastemill.reports.date_blocks import audit_date_blocks
from tastemill.reports.log_quality import (
    discover_fields,
    build_file_report,
    get_rejected_lines,
)
from tastemill.schema import EVENT_FIELDS, PAIR_KEY
from tastemill.sources.tables import has_table, read_lines, read_table, write_table
from tastemill.sources.workspace import output_path


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable log line as a typed event, with its source file and line number."""
    parsed = parse_events(read_lines(spark, data_dir))
    return filter_parseable_lines(parsed).select("file_path", "line_no", *EVENT_FIELDS)


def parse_full_lenient_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hand-edited logs into typed events, flagging lines that needed lenient parsing."""
    lines = read_lines(spark, data_dir).drop("delivered_at")
    if has_table(spark, data_dir, "edited_log_lines"):
        lines = lines.unionByName(read_lines(spark, data_dir, "edited_log_lines"))
    parsed = parse_hand_edited_events(lines)
    return filter_parseable_lines(parsed).select(
        "file_path", "line_no", "is_hand_edited", *EVENT_FIELDS
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that cannot be rated, with the reason, so that senders can be notified."""
    rejected = get_rejected_lines(read_lines(spark, data_dir))
    return write_table(rejected, output_path(spark, output_dir, "rejected_lines"))


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's contents, whether it arrived late, and where a strict run would fail."""
    return build_file_report(read_lines(spark, data_dir))


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and value types in each month's logs to detect schema drift."""
    return discover_fields(filter_month_lines(read_lines(spark, data_dir)))


def export_events_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export typed events in the original JSON log format, and return the written lines."""
    events = read_table(spark, data_dir, "order_events")
    exported = export_events(events, output_path(spark, output_dir, "exported_events"))
    event_id = extract_event_id(F.col("json_text"))
    return exported.select("log_month", event_id.alias("event_id"), "json_text")


def merge_redelivered_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each month into one event table, deduplicating events and applying corrections."""
    events = read_table(spark, data_dir, "order_events")
    merged = merge_deliveries(events, output_path(spark, output_dir, "merged_events"))
    return with_flattened_fields(merged).select(
        "event_id", *PAIR_KEY, "price", "discount", "received_at", "deliveries"
    )


def date_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or inconsistent date parts by organization."""
    return audit_date_blocks(read_table(spark, data_dir, "order_events"))


def repair_date_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute date parts from local time, so that each event trains the right segment models."""
    return with_repaired_date_blocks(read_table(spark, data_dir, "order_events"))
