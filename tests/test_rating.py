"""Tests for the rating formula on hand-computed cases and for the jobs that rate raw log lines."""

from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.functions.events import valid_events
from tastemill.functions.rating import preference_to_rating
from tastemill.operators.rating import rate_events, rate_with_running_maximum
from tastemill.plans import ratings
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import checkpoint
from tests.support import plain_logs, plain_models
from tests.support.compare import assert_same_rows, count_executed_operators
from tests.support.plain_models import group_by, is_deletion, pair_of
from tests.support.rows import make_deletion, make_event, to_dataframe

CASES = {
    "a lone event": ([make_event(1, 11)], [5]),
    "half the top share": (
        [make_event(1, 11), make_event(2, 11), make_event(2, 12)],
        [5, 3, 5],
    ),
    "a deletion is rated 1": ([make_event(1, 11), make_deletion(1, 11)], [5, 1]),
    "deletions count in shares": (
        [make_event(1, 11), make_deletion(1, 12), make_event(2, 11)],
        [3, 1, 5],
    ),
    "deletions set no maximum": (
        [make_deletion(1, 11), make_event(2, 11), make_event(2, 12)],
        [1, 5, 5],
    ),
    "only deletions": ([make_deletion(1, 11)], [1]),
    "other spellings are purchases": (
        [make_event(1, 11, order_element_change_type="deletion")],
        [5],
    ),
    "invalid events count nowhere": (
        [make_event(1, 11), make_event(1, 0), make_event(None, 11), make_event(0, 11)],
        [5, 5],
    ),
}


def make_numbered_events(spark, events):
    return to_dataframe(
        spark, "order_events", [e | {"event_id": str(i)} for i, e in enumerate(events)]
    )


@pytest.mark.parametrize("case", CASES)
def test_ratings_match_hand_computed_values(spark, case):
    events, expected = CASES[case]
    rated_rows = (
        rate_events(make_numbered_events(spark, events)).orderBy("event_id").collect()
    )
    assert [row.base_consumer.rating for row in rated_rows] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rating_uses_float32_multiplication(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    boundaries_df = spark.createDataFrame(
        [(0.2,), (0.4,), (0.6,), (0.8,), (1.0,)], "relative float"
    )
    rated_df = boundaries_df.select(preference_to_rating(F.col("relative")))
    assert [row[0] for row in rated_df.collect()] == [1, 2, 3, 4, 5]


def test_running_maximum_includes_only_earlier_and_tied_events(spark):
    def make_time_fields(epoch_ms):
        return {"event_date_block": {"epoch_milli": epoch_ms}}

    events = [
        make_event(2, 11),
        make_event(2, 11, **make_time_fields(5)),
        make_event(1, 11, **make_time_fields(5)),
        *[make_event(2, 12)] * 2,
    ]
    rated_df = rate_with_running_maximum(
        valid_events(to_dataframe(spark, "order_events", events))
    )
    pair_df = rated_df.filter("consumer_id = 2 AND product_id = 11")
    assert_same_rows(
        pair_df.select("epoch_milli", "rating", "final_rating"),
        [(None, 5, 3), (5, 3, 3)],
    )


def test_ratings_are_invariant_to_duplicating_and_reordering_input(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "order_events")
    baseline_df = rate_events(events_df)
    assert_same_rows(
        rate_events(events_df.union(events_df).repartition(5)),
        baseline_df.union(baseline_df),
    )


def expected_pair_ratings(lines):
    events_by_month = plain_models.rate_events_by_month(
        plain_logs.parse_valid_events(lines)
    )
    return {
        (month, *pair_of(event)): event["base_consumer"]["rating"]
        for month, events in events_by_month.items()
        for event in events
        if not is_deletion(event)
    }


def test_late_files_overwrite_affected_months_idempotently(spark, data_dir, tmp_path):
    lines = plain_logs.read_monthly_lines(data_dir)
    on_time_lines = [line for line in lines if not plain_logs.is_late(line)]
    old = expected_pair_ratings(on_time_lines)
    new = expected_pair_ratings(lines)
    changes = [
        (*key, old.get(key), new[key]) for key in new if old.get(key) != new[key]
    ]
    assert_same_rows(
        ratings.rerate_after_late_files(spark, data_dir, str(tmp_path)), changes
    )

    late_months = {line["log_month"] for line in lines if plain_logs.is_late(line)}
    superseded_months = {
        path.name[:4] for path in (tmp_path / "rated_logs" / "_superseded").iterdir()
    }
    assert superseded_months == late_months & {
        line["log_month"] for line in on_time_lines
    }

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert ratings.rerate_after_late_files(spark, data_dir, str(tmp_path)).isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_replay_resets_running_maximum_per_file(spark, data_dir):
    expected = []
    for month, lines in group_by(
        plain_logs.read_monthly_lines(data_dir), lambda r: r["log_month"]
    ).items():
        lines.sort(key=lambda line: line["line_no"])
        for e in plain_models.rated(
            plain_logs.parse_valid_events(lines), lambda e: e["file_path"]
        ):
            line_key = (month, e["file_path"], e["line_no"])
            expected.append(
                (*line_key, e["event_id"], *pair_of(e), e["base_consumer"]["rating"])
            )
    assert_same_rows(ratings.replay_split_dependent_ratings(spark, data_dir), expected)


def test_running_maximum_handles_hot_product_with_many_increasing_preferences(spark):
    shares = sorted(
        {
            Fraction(count, total)
            for total in range(1, 86)
            for count in range(1, total + 1)
        }
    )
    assert len(shares) > 2000
    timestamped_rows = sorted(
        ((consumer_id + 30 * i) * 100 + i, consumer_id, 7 if i < share.numerator else 8)
        for consumer_id, share in enumerate(shares)
        for i in range(share.denominator)
    )
    events = [
        make_event(*pair, order_element_change_type=None)
        for _, *pair in timestamped_rows
    ]
    expected = [
        e["base_consumer"]["rating"] for e in plain_models.rated(events, lambda _: 0)
    ]
    table = pa.table(
        list(zip(*timestamped_rows, strict=True)),
        ["epoch_milli", "consumer_id", "product_id"],
    )
    valid_df = spark.createDataFrame(table).withColumn("is_deletion", F.lit(False))
    rated_df = rate_with_running_maximum(checkpoint(valid_df), order=["epoch_milli"])
    assert rated_df.toArrow().sort_by("epoch_milli")["rating"].to_pylist() == expected


def test_only_join_back_to_events_uses_sort_merge_join(spark, configure, sample_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operator_counts = count_executed_operators(
        ratings.rate_typed_events(spark, sample_dir)
    )
    assert (operator_counts["SortMergeJoin"], operator_counts["Exchange"]) == (1, 2)
