"""Tests for multi-batch backfills: the stored output and how often it is read."""

from datetime import datetime

import pytest

from tastemill.functions.log_paths import is_late, filter_month_lines
from tastemill.jobs.backfill import Deliveries, backfill
from tastemill.plans.ratings import rerate_after_late_files
from tastemill.sources.logs import LogRoot
from tastemill.sources.tables import read_lines, write_table
from tests.support.compare import assert_same_rows, count_executed_operators
from tests.support.rows import (
    make_deletion,
    make_event,
    to_dataframe,
    to_json_line,
    write_tables,
)

PUNCTUAL = datetime(2024, 1, 2)
LATE = datetime(2025, 1, 2)


def make_log_file(name, delivered_at, *lines):
    texts = (to_json_line(line) if isinstance(line, dict) else line for line in lines)
    metadata = {"file_path": f"Logs/v1/2024/{name}", "delivered_at": delivered_at}
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]


# All lines, including the malformed ones, are synthetic test data.
EXTENDED_MONTH_LINES = [
    *make_log_file(
        "01/a",
        PUNCTUAL,
        make_event(1, 1),
        make_event(2, 1),
        make_deletion(2, 2, rating=4),
        None,
        "{",
    ),
    *make_log_file(
        "01/b",
        PUNCTUAL,
        make_event(None, 1),
        make_event(1, 0),
        '{"baseConsumer":{},"productId":3}',
    ),
    *make_log_file(
        "01/c",
        LATE,
        *[make_event(2, 2, 3, event_id="twice")] * 2,
        make_deletion(3, 4),
        "",
        "{",
    ),
    *make_log_file("02/a", PUNCTUAL, "[]"),
    *make_log_file("02/b", LATE, make_event(1, 1)),
]
UNCHANGED_MONTH_LINES = make_log_file("03/a", PUNCTUAL, make_event(1, 1))
LATE_ONLY_MONTH_LINES = make_log_file(
    "04/a", LATE, make_event(1, 1, 5), make_event(None, 1)
)
REDELIVERED_MONTH_LINES = [
    *make_log_file("05/a", PUNCTUAL, make_event(1, 1), make_event(2, 1), "{"),
    *make_log_file("05/a", LATE, make_event(2, 2)),
]


def test_multi_batch_backfill_matches_separate_backfills(spark, tmp_path):
    log_lines = [
        *EXTENDED_MONTH_LINES,
        *UNCHANGED_MONTH_LINES,
        *LATE_ONLY_MONTH_LINES,
        *REDELIVERED_MONTH_LINES,
    ]
    data_dir = write_tables(tmp_path / "data", log_lines=log_lines)
    expected_changes = [
        ("2401", 2, 1, 3, 2),
        ("2401", 2, 2, None, 5),
        ("2402", 1, 1, None, 5),
        ("2404", 1, 1, None, 5),
        ("2405", 2, 1, 5, 3),
        ("2405", 2, 2, None, 5),
    ]
    assert_same_rows(
        rerate_after_late_files(spark, data_dir, str(tmp_path)), expected_changes
    )

    batched_root, separate_root = (
        LogRoot(spark, str(tmp_path / name)) for name in ("rated_logs", "apart")
    )
    lines_df = filter_month_lines(read_lines(spark, data_dir))
    backfill(separate_root, Deliveries.in_table(lines_df.filter(~is_late())))
    assert_same_rows(
        backfill(separate_root, Deliveries.in_table(lines_df)), expected_changes
    )

    # A null line_text counts as an event without a consumer, not as a malformed line.
    malformed_counts = {"2401": 3, "2402": 1, "2403": 0, "2404": 0, "2405": 1}
    assert_same_rows(
        batched_root.read_rated_months(malformed_counts),
        separate_root.read_rated_months(malformed_counts),
    )
    assert_same_rows(batched_root.covered_files(), separate_root.covered_files())
    for month, count in malformed_counts.items():
        quarantine_df = spark.read.parquet(batched_root.quarantine_path(month))
        assert quarantine_df.columns == ["reason", "line_text", "file_path"]
        assert quarantine_df.count() == count
        assert_same_rows(
            quarantine_df, spark.read.parquet(separate_root.quarantine_path(month))
        )


def test_removes_pair_missing_from_redelivered_file(spark, tmp_path):
    root = LogRoot(spark, str(tmp_path / "root"))
    before = make_log_file(
        "01/a", PUNCTUAL, make_event(1, 1), make_event(2, 1), make_event(2, 2)
    )
    after = make_log_file("01/a", LATE, make_event(2, 1), make_event(2, 2))
    batches = (
        Deliveries.in_table(filter_month_lines(to_dataframe(spark, "log_lines", lines)))
        for lines in (before, after)
    )
    assert_same_rows(backfill(root, *batches), [("2401", 2, 1, 3, 5)])
    assert root.read_rated_log("2401ratings").count() == 2


def test_adds_late_files_without_rereading_output(spark, tmp_path, monkeypatch):
    read_rated_months = LogRoot.read_rated_months
    input_files = []

    def record_input_files(df):
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(
        LogRoot,
        "read_rated_months",
        lambda *args: record_input_files(read_rated_months(*args)),
    )
    monkeypatch.setattr(
        "tastemill.jobs.backfill.write_table",
        lambda df, path: write_table(record_input_files(df), path),
    )
    changes_df = rerate_after_late_files(
        spark, write_tables(tmp_path, log_lines=EXTENDED_MONTH_LINES)
    )
    assert input_files == []
    assert count_executed_operators(changes_df)["Exchange"] == 0
