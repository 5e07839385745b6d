"""Tests for log line parsing. All inline log lines, valid or malformed, are synthetic."""

import json
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tastemill.operators.parsing import parse_events, parse_hand_edited_events
from tastemill.plans import events
from tastemill.reports.log_quality import discover_fields
from tastemill.schema import EVENT_FIELDS, to_camel_case, field_paths, json_schema
from tests.support import plain_logs
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.support.plain_models import group_by
from tests.support.rows import make_event as order_event
from tests.support.rows import write_tables

IS_RETYPED = "startswith(file_path, 'Edited/')"

PARSEABLE_CASES = [
    ("{}", "product_id", 0),
    ("{}", "base_consumer", None),
    (' \t{"productId": 3} trailing {"productId": 4}', "product_id", 3),
    ("{'currency': 'it\\'s \"so\"'}", "currency", 'it\'s "so"'),
    ("{productId: 3}", "product_id", 3),
    ('{"ProductId": 3}', "product_id", 0),
    ('{"productId": "n/a", "productId": 3}', "product_id", 3),
    ('{"productId": 3, "productId": null}', "product_id", 0),
    ('{"other": {"productId": 3, "x": [1.5, "}"]}}', "product_id", 0),
    ('{"productId": "12"}', "product_id", 12),
    ('{"productId": "12.0"}', "product_id", 12),
    ('{"productId": 1.2e1}', "product_id", 12),
    ('{"productId": 1200e-2}', "product_id", 12),
    ('{"productId": 9007199254740993.0}', "product_id", 2**53 + 1),
    ('{"productId": -9223372036854775808.000}', "product_id", -(2**63)),
    ('{"price": -0.0}', "price", 0),
    ('{"currency": 1.50}', "currency", "1.50"),
    ('{"currency": 1e999}', "currency", "1e999"),
    ('{"currency": -0}', "currency", "-0"),
    ('{"currency": true}', "currency", "true"),
    (
        '{"currency": 123456789012345678901234567890}',
        "currency",
        "123456789012345678901234567890",
    ),
    ('{"currency": "{\\"a\\": 1.50}"}', "currency", '{"a": 1.50}'),
    ('{"currency": "[1]", "price": "1"}', "currency", "[1]"),
    ('{"currency": "\\u00e9\\ud83d\\ude00\\t\\/"}', "currency", "é😀\t/"),
    ('{"_corrupt": "x", "price": 1}', "price", 1),
    ('{"baseConsumer": 7, "baseConsumer": null}', "base_consumer", None),
    (
        '{"price": 1.0, "currency": "' + "\\\\:1" * 50_000 + '"}',
        "currency",
        "\\:1" * 50_000,
    ),
]
MALFORMED_LINES = {
    "blank": ["", " \t "],
    "not_object": [
        "null",
        "[{}]",
        "[]",
        "12",
        "warning",
        "{",
        '{"a": 1',
        '{"a": "x}',
        '{"a": 01}',
    ],
    "bad_field": [
        '{"price": 1.5}',
        '{"price": 2147483648}',
        '{"price": ""}',
        '{"price": true}',
        '{"price": [1]}',
        '{"price": 1e-30}',
        '{"price": 12.0000000000000000000000000000000000000001}',
        '{"productId": 9223372036854775808}',
        '{"productId": 1e400}',
        '{"currency": {}}',
        '{"currency": ["x"]}',
        '{"baseConsumer": "guest"}',
        '{"baseConsumer": "{}"}',
        '{"baseConsumer": ""}',
        '{"baseConsumer": []}',
        '{"baseConsumer": {"consumerPhase": {}}}',
        '{"eventDateBlock": {"hour": "noon"}}',
    ],
}
HAND_EDITED_LINES = {
    "/* fixed */ {productId = 3; currency => EUR} // by hand": '{"productId":3,"currency":"EUR"}',
    "{currency: TRUE, storeName: Null, price: 1.0} # note": '{"currency":"true","price":1}',
    "{storeName: 'a # b // c /* d */', tags: [,1,,]}": '{"storeName":"a # b // c /* d */"}',
    '{storeName: "tab\there \\q", currency: O\'Neil}': (
        '{"storeName":"tab\\there q","currency":"O\'Neil"}'
    ),
    "{baseConsumer={consumerId=4}; storeName='[x]'}": (
        '{"baseConsumer":{"consumerId":4},"storeName":"[x]"}'
    ),
    '\ufeff{"price": 2, "currency": ""}': '{"price":2,"currency":""}',
}


def parse(spark, lines, parser=parse_events):
    return collect_rows(
        parser(spark.createDataFrame([(line,) for line in lines], "line_text string"))
    )


def fields(row):
    return {name: row[name] for name in EVENT_FIELDS}


def test_parses_expected_field_values(spark):
    parsed = parse(spark, [line for line, _, _ in PARSEABLE_CASES])
    for row, (line, name, value) in zip(parsed, PARSEABLE_CASES, strict=True):
        assert (row["fault"], row[name]) == (None, value), line


@pytest.mark.parametrize("fault", MALFORMED_LINES)
def test_malformed_lines_report_expected_fault(spark, fault):
    for row in parse(spark, MALFORMED_LINES[fault]):
        assert row["fault"] == fault, row["line_text"]


def test_missing_numeric_fields_default_to_zero_only_in_non_null_structs(spark):
    (row,) = parse(
        spark, ['{"baseConsumer": "guest", "baseConsumer": {"rating": "2"}}']
    )
    assert list(row["base_consumer"].values()) == [0, None, None, None, 2]
    assert row["event_date_block"] is None


_field_names = st.sampled_from(
    ["price", "productId", "currency", "baseConsumer", "consumerPhase", "x"]
)
_scalars = st.one_of(
    st.sampled_from(
        ["null", "true", "0", "-0", "7", "7.0", "7.50", "1E2", '"7"', "'{'", "3e9"]
    ),
    st.text("a{}[]:,'\"\\\n é", max_size=4).map(json.dumps),
)


def _json_objects(values):
    members = st.tuples(
        st.sampled_from(["", "'", '"']),
        _field_names,
        st.sampled_from(["", " "]),
        values,
    )
    serialized = members.map(lambda m: f"{m[0]}{m[1]}{m[0]}:{m[2]}{m[3]}")
    return st.lists(serialized, max_size=4).map(
        lambda parts: "{" + ",".join(parts) + "}"
    )


_values = st.recursive(
    _scalars,
    lambda inner: _json_objects(inner) | inner.map("[{}]".format),
    max_leaves=5,
)
_truncation_points = st.sampled_from([None] * 6 + [-1, 9])
_lines = st.builds(
    lambda text, end: text[:end], _json_objects(_values), _truncation_points
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_lines, min_size=60, max_size=60))
def test_generated_lines_match_reference_parser(spark, lines):
    for row in parse(spark, lines):
        event = None if row["fault"] else fields(row)
        assert (row["fault"], event) == plain_logs.parse_line(row["line_text"])


def test_hand_edited_lines_parse_like_equivalent_json(spark):
    parsed = parse(spark, HAND_EDITED_LINES, parse_hand_edited_events)
    for row, standard_json in zip(parsed, HAND_EDITED_LINES.values(), strict=True):
        assert row["is_hand_edited"]
        assert (row["fault"], fields(row)) == plain_logs.parse_line(standard_json)


def test_lenient_parser_rejects_malformed_lines(spark):
    malformed = [
        "{a=1 /* open}",
        "{a=1,,b=2}",
        "{a=1;}",
        "{a=two words}",
        "{a='x}",
        "{price=x}",
        "#",
    ]
    assert all(
        row["fault"] for row in parse(spark, malformed, parse_hand_edited_events)
    )


def test_all_parseable_lines_become_events(spark, data_dir):
    expected = [
        (line["file_path"], line["line_no"], *event.values())
        for line in read_table_rows(data_dir, "log_lines")
        if (event := plain_logs.parse_line(line["line_text"])[1])
    ]
    assert_same_rows(events.parse_event_lines(spark, data_dir), expected)
    lenient_df = events.parse_full_lenient_syntax(spark, data_dir).filter(
        f"NOT {IS_RETYPED}"
    )
    assert_same_rows(
        lenient_df.filter("NOT is_hand_edited").drop("is_hand_edited"), expected
    )


def test_lenient_parser_accepts_most_hand_edited_lines(spark, sample_dir):
    lines = read_table_rows(sample_dir, "edited_log_lines")
    parsed = (
        events.parse_full_lenient_syntax(spark, sample_dir).filter(IS_RETYPED).collect()
    )
    standard_events = {
        (line["file_path"], line["line_no"], event["event_id"], event["product_id"])
        for line in lines
        if (event := plain_logs.parse_line(line["line_text"])[1])
    }
    assert standard_events == {
        (*row[:2], row.event_id, row.product_id) for row in parsed if not row[2]
    }
    assert (
        len(standard_events) < 0.5 * len(lines)
        and 0.94 < len(parsed) / len(lines) < 0.98
    )


def test_rejected_lines_are_quarantined_with_reason(spark, data_dir):
    expected = [
        (line["file_path"], line["line_no"], reason, line["line_text"])
        for line in read_table_rows(data_dir, "log_lines")
        if (reason := plain_logs.get_rejection_reason(line["line_text"]))
    ]
    assert_same_rows(events.quarantine_rejected_lines(spark, data_dir), expected)


def test_log_file_report(spark, data_dir):
    expected = []
    for path, lines in group_by(
        read_table_rows(data_dir, "log_lines"), lambda r: r["file_path"]
    ).items():
        month = plain_logs.parse_log_month(path)
        bad_line_nos = [
            line["line_no"]
            for line in lines
            if plain_logs.parse_line(line["line_text"])[0]
        ]
        valid_count = len(plain_logs.parse_valid_events(lines))
        counts = (
            len(lines),
            len(bad_line_nos),
            len(lines) - len(bad_line_nos) - valid_count,
            valid_count,
        )
        is_late = plain_logs.is_late(lines[0]) if month else None
        expected.append(
            (path, month, is_late, *counts, min(bad_line_nos, default=None))
        )
    assert_same_rows(events.log_file_report(spark, data_dir), expected)


def iter_field_types(json_object: dict, prefix: str = ""):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    for name, value in json_object.items():
        if isinstance(value, plain_logs.NumberLiteral):
            yield prefix + name, (
                "integer" if re.fullmatch(r"-?\d+", value) else "decimal"
            )
        else:
            yield prefix + name, type_names[type(value)]
        if isinstance(value, dict):
            yield from iter_field_types(value, f"{prefix}{name}.")


def expected_fields(lines):
    schema_fields = dict(field_paths(json_schema()))
    counts = Counter(
        (line["log_month"], *path_and_type)
        for line in lines
        for path_and_type in set(
            iter_field_types(plain_logs.parse_leading_object(line["line_text"]) or {})
        )
    )
    return [(*key, count, key[1] in schema_fields) for key, count in counts.items()]


def test_schema_inference(spark, data_dir):
    expected = expected_fields(plain_logs.read_monthly_lines(data_dir))
    assert_same_rows(events.infer_log_schema(spark, data_dir), expected)


def test_schema_inference_handles_edge_cases_and_deep_nesting(spark):
    texts = [
        *(line for line, _, _ in PARSEABLE_CASES),
        *(line for lines in MALFORMED_LINES.values() for line in lines),
        '{"a":' * 40 + '{"": {"": ":", "e": "true", "n": -1E5}}' + "}" * 40,
        '{"a": 1e5e3}',
        '{"a": "\\q"}',
    ]
    lines = [{"log_month": "2403", "line_text": text} for text in texts]
    assert_same_rows(
        discover_fields(spark.createDataFrame(lines)), expected_fields(lines)
    )


def test_exported_lines_are_compact_json_without_nulls(spark, data_dir, tmp_path):
    def to_json_value(value):
        if not isinstance(value, dict):
            return value
        return {
            to_camel_case(k): to_json_value(v)
            for k, v in value.items()
            if v is not None
        }

    def to_json_line(event):
        text = json.dumps(
            to_json_value(fields(event)), ensure_ascii=False, separators=(",", ":")
        )
        return re.sub(
            r"\\\\|\\u(....)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
        )

    source_events = read_table_rows(data_dir, "order_events")
    exported_df = events.export_events_json(spark, data_dir, str(tmp_path))
    assert_same_rows(
        exported_df,
        [(e["log_month"], e["event_id"], to_json_line(e)) for e in source_events],
    )
    partition_dirs = {
        path.name for path in (tmp_path / "exported_events").glob("log_month=*")
    }
    assert partition_dirs == {
        f"log_month={event['log_month']}" for event in source_events
    }


def test_json_export_round_trips(spark, sample_dir):
    exported_df = events.export_events_json(spark, sample_dir).select("json_text")
    parsed_df = parse_events(exported_df, "json_text")
    expected = map(fields, read_table_rows(sample_dir, "order_events"))
    assert_same_rows(parsed_df.select(*EVENT_FIELDS), expected)


def test_json_export_preserves_arbitrary_event_ids(spark, tmp_path):
    ids = [
        None,
        "",
        "a",
        "a",
        " a,",
        "12",
        "null",
        '"',
        "\\",
        'a\\","b',
        "\n\x00",
        "é😀 ",
    ]
    event_types = (None, '{"eventId":"other"}')
    source_events = [
        order_event(1, 2, event_id=i, event_type=t) for i in ids for t in event_types
    ]
    data_dir = write_tables(tmp_path, order_events=source_events)
    exported = collect_rows(events.export_events_json(spark, data_dir))
    assert Counter(row["event_id"] for row in exported) == Counter(
        ids * len(event_types)
    )
    assert all(
        row["event_id"] == json.loads(row["json_text"]).get("eventId")
        for row in exported
    )


def test_json_export_uses_from_json_only_as_event_id_fallback(spark, awkward_dir):
    plan = get_physical_plan(events.export_events_json(spark, awkward_dir))
    assert plan.count("from_json") == plan.count("ELSE from_json") == 1
