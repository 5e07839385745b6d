"""Incrementally maintained tables, merged one month or one run at a time.

A delivery contains all rows for its month or run. A previously merged delivery is skipped only if
its row count and checksum are unchanged. A changed month replaces its earlier contribution, and a
changed run is merged again. Deliveries can arrive in any order.
"""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tastemill.functions.digests import checksum_agg
from tastemill.functions.documents import run_date
from tastemill.functions.events import valid_events, with_flattened_fields
from tastemill.functions.segments import segment_type_ordinal
from tastemill.functions.times import timestamp_literal
from tastemill.operators.months import month_number
from tastemill.operators.ordering import max_row_per_group
from tastemill.operators.rating import rate_pairs
from tastemill.operators.serving import RECENCY_COLUMNS
from tastemill.schema import DOCUMENT_SCHEMA, EVENT_SCHEMA, LIST_KEY, PAIR_KEY
from tastemill.sources.merge_table import DEFAULT_PARTITION, MergeTable

_DELIVERED_EVENT_SCHEMA = (
    StructType(list(EVENT_SCHEMA))
    .add("log_month", StringType())
    .add("received_at", TimestampNTZType())
    .add("deliveries", LongType())
)
_DEDUP_ORDER_COLUMNS = ("received_at", "discount", "price", "product_id", "consumer_id")
_PAIR_COUNTS_SCHEMA = (
    "consumer_id bigint, product_id bigint, pair_rows bigint, deletions bigint, "
    "first_month string, last_month string"
)


def merge_deliveries(events: DataFrame, path: str) -> DataFrame:
    """Upsert events into a table with one row per ``event_id``, and return the table.

    Keeps the latest delivery and counts all of them in ``deliveries``. Rows with a null id are not
    deduplicated. The table is partitioned by month, so a merge reads and rewrites no other month.
    """
    table = MergeTable(
        events.sparkSession,
        path,
        _DELIVERED_EVENT_SCHEMA,
        _deduplicate_deliveries,
        month_number(),
    )
    deliveries_df = events.withColumn("deliveries", F.lit(1)).select(
        *_DELIVERED_EVENT_SCHEMA.fieldNames()
    )
    for month, checksum in _collect_delivery_checksums(
        deliveries_df, F.col("log_month")
    ):
        table.replace(
            int(month), deliveries_df.filter(F.col("log_month") == month), checksum
        )
    return table.read()


def merge_pair_ratings(events: DataFrame, path: str) -> DataFrame:
    """Merge events into a table of monthly pair counts, and return the all-time ratings table.

    All ratings are recomputed from the stored counts after each month, because a pair's rating can
    depend on other pairs' events.
    """
    spark = events.sparkSession
    month_partition = month_number("first_month")
    counts_table = MergeTable(
        spark,
        f"{path}/counts",
        _PAIR_COUNTS_SCHEMA,
        _aggregate_pair_counts,
        month_partition,
    )
    ratings_table = MergeTable(
        spark, f"{path}/ratings", f"{_PAIR_COUNTS_SCHEMA}, rating int", _rate_totals
    )
    for month, checksum in _collect_delivery_checksums(events, F.col("log_month")):
        counts_df = valid_events(events.filter(F.col("log_month") == month)).selectExpr(
            *PAIR_KEY,
            "1 AS pair_rows",
            "int(is_deletion) AS deletions",
            "log_month AS first_month",
            "log_month AS last_month",
        )
        counts_table.replace(int(month), counts_df, checksum)
        ratings_table.replace(
            DEFAULT_PARTITION,
            counts_table.read().withColumn("rating", F.lit(0)),
            str(counts_table.version),
        )
    return ratings_table.read()


def merge_current_lists(documents: DataFrame, path: str) -> DataFrame:
    """Upsert runs into a serving table of each consumer's latest recommendations, and return it."""
    columns = [
        *LIST_KEY,
        "document_id",
        "written_at",
        "first_written_at",
        "recommendations",
    ]
    schema = f"{DOCUMENT_SCHEMA}, first_written_at timestamp_ntz"
    table = MergeTable(
        documents.sparkSession,
        path,
        schema,
        _get_latest_recommendations,
        segment_type_ordinal(),
    )
    written_at = F.col("written_at")
    updates_df = documents.withColumn("first_written_at", written_at).select(*columns)
    for day, checksum in _collect_delivery_checksums(updates_df, run_date()):
        run_filter = written_at.isNull()
        if day:
            day_bounds = (
                datetime.combine(day, time_of_day)
                for time_of_day in (time.min, time.max)
            )
            run_filter = written_at.between(*map(timestamp_literal, day_bounds))
        table.merge(updates_df.filter(run_filter), str(day), checksum)
    return table.read().select(*columns)


def _collect_delivery_checksums(rows: DataFrame, delivery_key: Column) -> list[tuple]:
    """Return each delivery's key and the checksum of its rows, sorted by key."""
    checksums_df = rows.groupBy(delivery_key.alias("delivery")).agg(
        checksum_agg(rows.columns)
    )
    return sorted(checksums_df.collect(), key=lambda row: str(row.delivery))


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    handled_columns = (*_DEDUP_ORDER_COLUMNS, "event_id", "deliveries")
    remaining_columns = [name for name in rows.columns if name not in handled_columns]
    latest_df = max_row_per_group(
        with_flattened_fields(rows.filter("event_id IS NOT NULL")),
        ["event_id"],
        [*_DEDUP_ORDER_COLUMNS, *remaining_columns],
        deliveries=F.sum("deliveries"),
    )
    return latest_df.select(*rows.columns).union(rows.filter("event_id IS NULL"))


def _aggregate_pair_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEY).agg(
        F.sum("pair_rows").alias("pair_rows"),
        F.sum("deletions").alias("deletions"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )


def _rate_totals(totals: DataFrame) -> DataFrame:
    return rate_pairs(totals).select(*totals.columns)


def _get_latest_recommendations(rows: DataFrame) -> DataFrame:
    first_written_at = F.min("first_written_at")
    return max_row_per_group(
        rows,
        LIST_KEY,
        [*RECENCY_COLUMNS, "recommendations"],
        first_written_at=first_written_at,
    )
