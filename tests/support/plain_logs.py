"""Pure-Python recursive-descent log parser, used as a reference for testing the Spark jobs."""

import json
import re
from fractions import Fraction

from pyspark.sql.types import IntegerType, StringType, StructType

from tastemill.schema import EVENT_SCHEMA, to_camel_case
from tests.support.compare import read_table_rows

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TOKEN = re.compile(rf""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|{_NUMBER}|\w+|[^ \t]""")
_JSON_LITERALS = {"true": True, "false": False, "null": None}


class NumberLiteral(str):
    """A JSON number stored as its original source text."""


class FieldTypeError(Exception):
    """Raised when a value cannot be cast to its event field's type."""


def parse_leading_object(line: str) -> dict | None:
    """Parse the JSON object at the start of a line, or return None if there is no complete one."""
    tokens = iter(_TOKEN.findall(line))
    try:
        parsed = _parse_value(next(tokens), tokens)
    except (ValueError, StopIteration):
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_line(line: str) -> tuple[str | None, dict | None]:
    """Parse a line into ``(parse_error, event)``, exactly one of which is None."""
    if not line.strip(" \t"):
        return "blank", None
    if (members := parse_leading_object(line)) is None:
        return "not_object", None
    try:
        return None, _cast_value(members, EVENT_SCHEMA)
    except FieldTypeError:
        return "bad_field", None


def get_rejection_reason(line: str) -> str | None:
    parse_error, event = parse_line(line)
    if parse_error or event["base_consumer"] is None:
        return parse_error or "no_consumer"
    return None if event["product_id"] else "no_product"


def parse_log_month(path: str) -> str | None:
    match = re.match(r"Logs/v1/20(\d\d)/(\d\d)/", path)
    is_hidden = any(part[0] in "_." for part in path.split("/"))
    return (
        match[1] + match[2]
        if match and 1 <= int(match[2]) <= 12 and not is_hidden
        else None
    )


def is_late(line: dict) -> bool:
    return f"{line['delivered_at']:%Y%m}" > f"20{parse_log_month(line['file_path'])}"


def read_monthly_lines(data_dir: str) -> list[dict]:
    rows = read_table_rows(data_dir, "log_lines")
    lines = (row | {"log_month": parse_log_month(row["file_path"])} for row in rows)
    return [line for line in lines if line["log_month"]]


def parse_valid_events(lines: list[dict]) -> list[dict]:
    valid_lines = (
        line for line in lines if not get_rejection_reason(line["line_text"])
    )
    return [line | parse_line(line["line_text"])[1] for line in valid_lines]


def read_archived_events(data_dir: str) -> list[dict]:
    rows = read_table_rows(data_dir, "old_rated_lines")
    lines = [row | {"line_text": row["line_bytes"].decode("latin-1")} for row in rows]
    events = parse_valid_events(lines)
    return [event for event in events if 1 <= event["base_consumer"]["rating"] <= 5]


def _parse_value(token: str, tokens):
    if token == "{":
        return dict(_items(tokens, "}", _parse_member))
    if token == "[":
        return _items(tokens, "]", _parse_value)
    if token in _JSON_LITERALS:
        return _JSON_LITERALS[token]
    return (
        NumberLiteral(token) if re.fullmatch(_NUMBER, token) else _parse_string(token)
    )


def _items(tokens, closing_token: str, parse_item) -> list:
    if (token := next(tokens)) == closing_token:
        return []
    items = [parse_item(token, tokens)]
    while (token := next(tokens)) == ",":
        items.append(parse_item(next(tokens), tokens))
    if token != closing_token:
        raise ValueError(token)
    return items


def _parse_member(token: str, tokens) -> tuple:
    name = token if re.fullmatch(r"\w+", token) else _parse_string(token)
    if next(tokens) != ":":
        raise ValueError(name)
    return name, _parse_value(next(tokens), tokens)


def _parse_string(token: str) -> str:
    if len(token) < 2 or token[0] not in "\"'":
        raise ValueError(token)
    quote_replacements = {'"': '\\"', "\\'": "'"}
    body = re.sub(
        r'\\.|"', lambda match: quote_replacements.get(match[0], match[0]), token[1:-1]
    )
    return json.loads(f'"{body}"')


def _cast_value(value, data_type):
    if isinstance(data_type, StructType):
        if value is None:
            return None
        if not isinstance(value, dict):
            raise FieldTypeError
        return {
            f.name: _cast_value(value.get(to_camel_case(f.name)), f.dataType)
            for f in data_type
        }
    if isinstance(value, dict | list):
        raise FieldTypeError
    text = json.dumps(value) if isinstance(value, bool) else value
    if isinstance(data_type, StringType):
        return text
    if text is None:
        return 0
    limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
    is_integer = re.fullmatch(_NUMBER, text) and Fraction(text).is_integer()
    if not is_integer or not -limit <= Fraction(text) < limit:
        raise FieldTypeError
    return int(Fraction(text))
