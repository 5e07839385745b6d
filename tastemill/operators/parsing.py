"""Parse log lines into typed events using only Spark's built-in JSON parser.

A line is parseable if it starts with a complete JSON object whose event fields match the schema:

* a number must be an in-range integer, and may be written as ``12``, ``"12"`` or ``12.0``;
* a string field accepts any scalar and preserves it verbatim;
* a struct accepts only an object;
* null is treated as missing, and a missing number defaults to 0.

Single quotes, unquoted field names, unknown fields and trailing text are allowed. For duplicate
keys, the last value is used.

Nearly all lines take the fast path, a single typed parse. Only lines that it rejects, or whose
string values it may have reserialized, are parsed again on the slow path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from tastemill.functions.event_json import event_fields_sql, map_fields_sql
from tastemill.functions.hand_edited_json import normalize_json
from tastemill.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_object,
    starts_with_brace,
    quote_numbers,
    read_json,
    mask_json_values,
)
from tastemill.schema import field_paths, json_schema

BLANK = "blank"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
NO_CONSUMER = "no_consumer"
NO_PRODUCT = "no_product"

_STRING_SCHEMA = json_schema(leaf_type=StringType())
_FIELD_TYPES = dict(field_paths(json_schema()))
_STRING_PATHS = [
    path
    for path, data_type in _FIELD_TYPES.items()
    if isinstance(data_type, StringType)
]
_INTEGER_PATHS = [
    path
    for path, data_type in _FIELD_TYPES.items()
    if isinstance(data_type, IntegralType)
]
_STRUCT_PATHS = [
    path
    for path, data_type in _FIELD_TYPES.items()
    if isinstance(data_type, StructType)
]

# Matches the start of an object, array, float, infinity or negative zero as serialized by Spark.
_RESERIALIZED_VALUE_PATTERN = r"""\n(?:[{\["]|-?\d++\.\d|0\n)"""


def parse_events(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Add the 21 event fields and ``fault`` to every line.

    ``fault`` is null for a parseable line. Otherwise it is ``blank``, ``not_object`` or
    ``bad_field``, and the event field values are undefined.
    """
    return _resolve_ambiguous_lines(_parse_fast_path(lines, F.col(text)), lines.columns)


def parse_hand_edited_events(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse like ``parse_events``, also accepting the lenient syntax of ``hand_edited_json``.

    ``is_hand_edited`` flags lines that had to be normalized before parsing.
    """
    line = F.col("_doubtful")
    normalized = (
        _parse_fast_path(lines, F.col(text))
        .withColumn("is_hand_edited", line.isNotNull() & ~is_object(line))
        .withColumn(
            "_doubtful",
            F.when(F.col("is_hand_edited"), normalize_json(line)).otherwise(line),
        )
    )
    return _resolve_ambiguous_lines(normalized, [*lines.columns, "is_hand_edited"])


def filter_parseable_lines(parsed: DataFrame) -> DataFrame:
    """Keep successfully parsed lines, dropping ``fault`` and the raw text."""
    return parsed.filter("fault IS NULL").drop("fault", "line_text")


def rejection_reason() -> Column:
    """Return the first reason a parsed line cannot be rated, or null for a valid event."""
    return F.coalesce(
        "fault",
        F.when(F.col("base_consumer").isNull(), NO_CONSUMER),
        F.when(F.col("product_id") == 0, NO_PRODUCT),
    )


def _parse_fast_path(lines: DataFrame, line: Column) -> DataFrame:
    """Parse lines into ``_quick``, keeping the raw text of ambiguous ones in ``_doubtful``."""
    string_fields_sql = ", ".join(f"_quick.{path}" for path in _STRING_PATHS)
    is_unambiguous = (
        starts_with_brace(line)
        & F.col(f"_quick.{CORRUPT_RECORD_COLUMN}").isNull()
        & ~F.expr(rf"concat_ws('\n', '', {string_fields_sql}, '')").rlike(
            _RESERIALIZED_VALUE_PATTERN
        )
    )
    parsed = lines.withColumn(
        "_quick",
        read_json(line, json_schema().add(CORRUPT_RECORD_COLUMN, StringType())),
    )
    return parsed.withColumn("_doubtful", F.when(~is_unambiguous, line))


def _resolve_ambiguous_lines(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns``, the event fields and ``fault``, reparsing any ambiguous lines."""
    record = F.coalesce("_careful", F.col("_quick").dropFields(CORRUPT_RECORD_COLUMN))
    resolved = _parse_slow_path(parsed).select(
        *columns, "_fault", record.alias("_record")
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parse.
    with_barrier = resolved.select(
        *columns, F.inline(F.array(F.struct("_fault", "_record")))
    )
    passthrough_cols = (f"`{name}`" for name in columns)
    return with_barrier.selectExpr(
        *passthrough_cols, *event_fields_sql("_record."), "_fault AS fault"
    )


def _parse_slow_path(lines: DataFrame) -> DataFrame:
    """Reparse lines with a non-null ``_doubtful`` into a ``_careful`` record and ``_fault``."""
    line = F.col("_doubtful")
    integer_fields_sql = ", ".join(
        f"coalesce(_written.{path}, '0')" for path in _INTEGER_PATHS
    )
    raw_struct_schema = ", ".join(f"{path} string" for path in _STRUCT_PATHS)
    parsed = lines.withColumns(
        {
            "_written": read_json(quote_numbers(line), _STRING_SCHEMA),
            "_shape": mask_json_values(line),
        }
    ).withColumns(
        {
            "_numbers": F.transform(
                F.expr(f"nvl2(_written, array({integer_fields_sql}), NULL)"),
                _parse_exact_long,
            ),
            "_leaves": read_json(F.col("_shape"), _STRING_SCHEMA),
            "_structs": read_json(F.col("_shape"), raw_struct_schema),
        }
    )

    def cast_field_sql(path: str, data_type: DataType) -> str:
        if not isinstance(data_type, IntegralType):
            return path
        index = _INTEGER_PATHS.index(path.removeprefix("_written."))
        return f"try_cast(_numbers[{index}] AS {data_type.simpleString()})"

    type_mismatches = [
        *(
            f"{cast_field_sql(path, _FIELD_TYPES[path])} IS NULL"
            for path in _INTEGER_PATHS
        ),
        *(f"left(_leaves.{path}, 1) IN ('{{', '[')" for path in _STRING_PATHS),
        *(f"left(_structs.{path}, 1) != '{{'" for path in _STRUCT_PATHS),
    ]
    parse_error = (
        F.when(line.isNull(), None)
        .when(F.btrim(line, F.lit(" \t")) == "", BLANK)
        .when(~is_object(line), NOT_OBJECT)
        .when(
            F.expr(f"array_contains(array({', '.join(type_mismatches)}), true)"),
            BAD_FIELD,
        )
    )
    fields_sql = ", ".join(
        map_fields_sql(_STRING_SCHEMA, json_schema(), "_written.", cast_field_sql)
    )
    return parsed.withColumns(
        {
            "_fault": parse_error,
            "_careful": F.expr(f"IF(_doubtful IS NULL, NULL, struct({fields_sql}))"),
        }
    )


def _parse_exact_long(written: Column) -> Column:
    """Parse a string such as ``12``, ``12.0`` or ``1.2e1`` as a bigint, or null if inexact."""

    def significant_digits(text: Column) -> Column:
        return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))

    rounded = written.try_cast("decimal(38, 0)").try_cast("bigint")
    is_exact = significant_digits(written) == significant_digits(rounded.cast("string"))
    return F.coalesce(written.try_cast("bigint"), F.when(is_exact, rounded))
