"""Column expressions for the logs' JSON dialect, which allows single quotes and unquoted keys.

The patterns use possessive quantifiers only, so they run in linear time on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT_RECORD_COLUMN = "_corrupt"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
STRING_PATTERN = (
    "(?:" + "|".join(rf"{q}(?:[^{q}\\\x00-\x1f]++|{_ESCAPE})*+{q}" for q in "\"'") + ")"
)
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"


def read_json(text: Column, schema: StructType | str) -> Column:
    """Parse the first JSON value in ``text``.

    If ``schema`` includes ``CORRUPT_RECORD_COLUMN``, it is set on a parse error or schema mismatch.
    """
    return F.from_json(text, schema, _JSON_OPTIONS)


def starts_with_brace(text: Column) -> Column:
    """Check whether ``text`` starts with an opening brace, ignoring leading spaces and tabs."""
    return text.startswith("{") | text.rlike(r"\A[ \t]++\{")


def is_object(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object, regardless of its fields."""
    return starts_with_brace(text) & read_json(text, "map<string, string>").isNotNull()


def quote_numbers(text: Column) -> Column:
    """Quote numeric field values so that parsing preserves their exact digits."""
    prefix_pattern = rf"""(?:[^"':]++|{STRING_PATTERN}|:(?!\s*+[\d-]))*+:\s*+"""
    return F.regexp_replace(text, rf"\G({prefix_pattern})({NUMBER_PATTERN})", '$1"$2"')


def mask_json_values(text: Column) -> Column:
    """Replace string and numeric field values in ``text`` with type markers.

    A string becomes ``":"``, an integer ``""`` and any other number its quoted decimal point or
    exponent letter. The result is well-formed if and only if ``text`` is.
    """
    prefix_pattern = rf"""(?:[^"':]++|{STRING_PATTERN}|:(?!\s*+["'\d-]))*+"""
    string_value_pattern = rf"(:)\s*+{STRING_PATTERN}"
    number_value_pattern = rf":\s*+(?=-?\d++([.eE])?){NUMBER_PATTERN}"
    return F.regexp_replace(
        text,
        rf"\G({prefix_pattern})(?:{string_value_pattern}|{number_value_pattern})",
        '$1:"$2$3"',
    )


def masked_value_type(value: Column) -> Column:
    """Return the JSON type of a field masked by ``mask_json_values`` and parsed as a string."""
    return (
        F.when(value.isNull(), "null")
        .when(value == ":", "string")
        .when(value == "", "integer")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("decimal")
    )
