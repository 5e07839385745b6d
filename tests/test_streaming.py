"""Streaming output is the same regardless of input batching or job interruptions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.plans import streams, streams_sql
from tastemill.schema import PAIR_KEY
from tastemill.sources.files import create_text
from tastemill.streaming.intake import LogIngestion
from tests.support import plain_logs
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, read_table_rows
from tests.support.plain_models import (
    solve_least_squares,
    is_deletion,
    pair_of,
    extract_ratings,
    read_saved_vectors,
)
from tests.support.rows import make_event, write_tables

SQL_CASES = {
    streams.stream_distinct_events: ("order_events", streams_sql.DISTINCT_EVENTS),
    streams.stream_pair_ratings: ("order_events", streams_sql.MONTHLY_PAIR_RATINGS),
    streams.stream_hourly_activity: ("order_events", streams_sql.HOURLY_ACTIVITY),
    streams.stream_trending_products: ("order_events", streams_sql.TRENDING_PRODUCTS),
    streams.stream_next_product_offers: ("order_events", streams_sql.NEXT_OFFERS),
    streams.stream_current_recommendations: (
        "stored_recommendations",
        streams_sql.COUNTED_CURRENT_LISTS,
    ),
}


def run_in_three_batches(spark, base_dir, query, source_table):
    """Run a query after each third of a table, dropping the second commit to simulate a crash."""
    tables = make_edge_case_tables()
    rows = tables.pop(source_table)
    data_dir = write_tables(base_dir / "data", **tables)
    output_dir = base_dir / "output"
    for batch_index in range(3):
        write_tables(base_dir / "data", **{source_table: rows[batch_index::3]})
        result = query(spark, data_dir, str(output_dir))
        if batch_index == 1:
            commit_files = list(output_dir.glob("*/progress/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return result, data_dir


def expected_ingested_events(data_dir):
    return [
        (
            e["file_path"],
            e["line_no"],
            e["log_month"],
            e["event_id"],
            *pair_of(e),
            is_deletion(e),
        )
        for e in plain_logs.parse_valid_events(plain_logs.read_monthly_lines(data_dir))
    ]


def expected_refreshed_recommendations(data_dir):
    product_factors = read_saved_vectors(data_dir, "product")["general", "all"]
    consumer_factors = solve_least_squares(
        extract_ratings(read_table_rows(data_dir, "rated_events")), product_factors
    )
    for consumer, x in consumer_factors.items():
        scores = {
            product: float(np.dot(x, y)) for product, y in product_factors.items()
        }
        top_products = sorted(
            scores, key=lambda product: (-round(scores[product], 6), product)
        )[:10]
        yield from (
            (consumer, rank, p, scores[p]) for rank, p in enumerate(top_products, 1)
        )


@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_restarted_stream_matches_sql(spark, tmp_path, query):
    source_table, sql = SQL_CASES[query]
    result, data_dir = run_in_three_batches(spark, tmp_path, query, source_table)
    assert_matches_sql(result, sql, data_dir)


def test_lower_maximum_increases_ratings_of_pairs_without_new_events(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_ratings(*events):
        data_dir = write_tables(tmp_path / "data", order_events=list(events))
        return streams.stream_pair_ratings(spark, data_dir, str(tmp_path)).select(
            *PAIR_KEY, "rating"
        )

    def fail_between_table_writes(session, path, text):
        if "/ratings/" in path:
            raise ConnectionError
        create_text(session, path, text)

    initial_ratings = ingest_and_get_ratings(
        make_event(1, 11), make_event(2, 11), make_event(2, 12)
    )
    assert_same_rows(initial_ratings, [(1, 11, 5), (2, 11, 3), (2, 12, 5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("tastemill.sources.files.create_text", fail_between_table_writes)
        ingest_and_get_ratings(make_event(1, 13), make_event(1, 13))
    assert_same_rows(
        ingest_and_get_ratings(), [(1, 11, 4), (1, 13, 5), (2, 11, 5), (2, 12, 5)]
    )


def test_restarted_ingestion_processes_each_line_exactly_once(spark, tmp_path):
    result, data_dir = run_in_three_batches(
        spark, tmp_path, streams.stream_log_intake, "log_lines"
    )
    assert_same_rows(result, expected_ingested_events(data_dir))
    lines = plain_logs.read_monthly_lines(data_dir)
    parse_errors = (plain_logs.parse_line(line["line_text"])[0] for line in lines)
    quarantine = LogIngestion(
        spark, str(tmp_path / "output" / "log_intake")
    ).quarantine()
    assert Counter(row.reason for row in quarantine.collect()) == Counter(
        filter(None, parse_errors)
    )


def test_restarted_refresh_counts_each_rating_exactly_once(spark, tmp_path):
    query = streams.stream_refresh_recommendations
    result, data_dir = run_in_three_batches(spark, tmp_path, query, "rated_events")
    assert_same_rows(result, expected_refreshed_recommendations(data_dir))


def test_ingests_sample_logs(spark, sample_dir):
    assert_same_rows(
        streams.stream_log_intake(spark, sample_dir),
        expected_ingested_events(sample_dir),
    )


def test_refreshes_sample_recommendations(spark, sample_dir):
    result = streams.stream_refresh_recommendations(spark, sample_dir)
    assert_same_rows(result, expected_refreshed_recommendations(sample_dir))


@pytest.mark.parametrize(
    "query", [streams.stream_pair_ratings, streams.stream_trending_products]
)
def test_batch_does_not_read_files_from_other_months(spark, tmp_path, query):
    def run_batch(month, product):
        time_fields = {
            "log_month": f"240{month}",
            "event_date_block": {"epoch_milli": month * 10**10},
        }
        events = [
            make_event(1, product, **time_fields),
            make_event(2, 7, **time_fields),
        ]
        data_dir = write_tables(tmp_path / "data", order_events=events)
        return query(spark, data_dir, str(tmp_path / "output")), data_dir

    run_batch(1, 7)
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "output").rglob("*.parquet")
    }
    # Corrupt the first month's files so that reading them while processing the second month fails.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    run_batch(2, 7)
    result, data_dir = run_batch(2, 8)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_sql(result, SQL_CASES[query][1], data_dir)
