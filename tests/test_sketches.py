"""Check that sketch estimates stay within their documented error bounds."""

import pytest
from tastemill.reports.sketches import (
    estimate_segment_sizes,
    find_hot_keys,
    summarise_segments,
)
from tests.support.compare import assert_same_rows, read_table_rows


def read_valid_events(data_dir):
    events = read_table_rows(data_dir, "order_events")
    return [e for e in events if e["base_consumer"] and e["product_id"]]


def high_cardinality_events(spark):
    """Generate 300,000 events for 200,001 consumers, too many for the sketches to count exactly."""
    return spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS consumer_id",
        "IF(id % 100 = 0, 7, id + 10) AS product_id",
        "id % 250 AS store_id",
        "IF(id < 150000, '2401', '2402') AS log_month",
        "1 AS organization_id",
        "int(NULL) AS week_day",
        "string(NULL) AS time_of_day",
    )


def test_large_segment_estimates_are_accurate_and_ignore_duplicates(spark):
    events_df = high_cardinality_events(spark)
    baseline_df, with_duplicates_df = (
        estimate_segment_sizes(summarise_segments(df)).drop("event_rows")
        for df in (events_df, events_df.union(events_df).repartition(3))
    )
    assert_same_rows(baseline_df, with_duplicates_df)
    overall = baseline_df.filter("segment_type = 'general' AND span = 'all'").first()
    assert overall[-3:] == pytest.approx((200_001, 297_001, 299_001), rel=0.05)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    estimates = {
        row[:2]: row.estimated_rows
        for row in find_hot_keys(high_cardinality_events(spark)).collect()
    }
    assert estimates == pytest.approx(
        {("consumer", -1): 100_000, ("product", 7): 3_000}, abs=750
    )
