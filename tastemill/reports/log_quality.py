"""Data quality reports for delivered logs: rejected lines, per-file counts and field usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.json_text import (
    is_object,
    read_json,
    mask_json_values,
    masked_value_type,
)
from tastemill.functions.log_paths import is_late, is_month_file, extract_log_month
from tastemill.operators.parsing import parse_events, rejection_reason
from tastemill.schema import field_paths, json_schema

_JSON_FIELDS_TYPE = "array<struct<path: string, value: string>>"


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that yield no valid event, each with the first ``reason`` that applies."""
    parsed = parse_events(lines).withColumn("reason", rejection_reason())
    return parsed.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's month, lateness, line counts and the line a strict run would fail on."""
    path = F.col("file_path")
    is_unreadable = F.col("fault").isNotNull()
    is_valid = rejection_reason().isNull()
    delivered_at = F.max("delivered_at").alias("delivered_at")
    metrics = {
        "line_count": F.count("*"),
        "unreadable_lines": F.count_if(is_unreadable),
        "invalid_events": F.count_if(~is_unreadable & ~is_valid),
        "valid_events": F.count_if(is_valid),
        "first_unreadable_line": F.min(F.when(is_unreadable, F.col("line_no"))),
    }
    return (
        parse_events(lines)
        .groupBy("file_path")
        .agg(delivered_at, *(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("log_month", F.when(is_month_file(path), extract_log_month(path)))
        .select("file_path", "log_month", is_late().alias("is_late"), *metrics)
    )


def discover_fields(month_lines: DataFrame) -> DataFrame:
    """Count lines by month, field path and JSON type, including nested fields at any depth.

    Lines are first grouped by shape (their JSON with values masked). There are few distinct
    shapes, so parsing them is cheap regardless of the number of lines.
    """
    known_paths = [path for path, _ in field_paths(json_schema())]
    shapes = month_lines.groupBy(
        "log_month", mask_json_values(F.col("line_text")).alias("shape")
    ).count()
    fields = F.transform(
        _flatten_json_fields(F.col("shape")),
        lambda field: F.struct(
            field["path"].alias("field_path"),
            masked_value_type(field["value"]).alias("json_type"),
        ),
    )
    distinct_fields = F.when(is_object(F.col("shape")), F.array_distinct(fields))
    return (
        shapes.select("log_month", "count", F.inline(distinct_fields))
        .groupBy("log_month", "field_path", "json_type")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("is_known", F.col("field_path").isin(known_paths))
    )


def _flatten_json_fields(shape: Column) -> Column:
    """Return the dotted path and value of every field, traversing nested objects breadth-first."""

    def expand_level(acc: Column, _: Column) -> Column:
        objects = F.filter(acc["level"], lambda field: field["value"].startswith("{"))
        children = F.transform(
            objects,
            lambda parent: _parse_object_fields(parent["value"], parent["path"]),
        )
        return F.struct(
            F.concat(acc["seen"], acc["level"]).alias("seen"),
            F.flatten(children).alias("level"),
        )

    initial_state = F.struct(
        F.array().cast(_JSON_FIELDS_TYPE).alias("seen"),
        _parse_object_fields(shape, F.lit(None)).cast(_JSON_FIELDS_TYPE).alias("level"),
    )
    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(shape, F.lit(r"\{")))
    return F.aggregate(levels, initial_state, expand_level, lambda acc: acc["seen"])


def _parse_object_fields(text: Column, parent_path: Column) -> Column:
    """Parse the fields of one JSON object, keeping the last occurrence of a duplicate key."""

    def deduplicate_keys(entries: Column) -> Column:
        reversed_keys = F.reverse(entries["key"])
        count = F.size(reversed_keys)
        return F.filter(
            entries,
            lambda entry, i: i + F.array_position(reversed_keys, entry.key) == count,
        )

    parsed_once = F.array(F.map_entries(read_json(text, "map<string, string>")))
    return F.transform(
        F.flatten(F.transform(parsed_once, deduplicate_keys)),
        lambda entry: F.struct(
            F.concat_ws(".", parent_path, entry["key"]).alias("path"),
            entry["value"].alias("value"),
        ),
    )
