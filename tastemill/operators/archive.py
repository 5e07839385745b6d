"""Validate archived rating logs and merge them with current ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.rating import MAX_RATING, MIN_RATING
from tastemill.operators.parsing import (
    parse_events,
    filter_parseable_lines,
    rejection_reason,
)
from tastemill.schema import PAIR_KEY

BAD_RATING = "bad_rating"


def archive_rejection_reason() -> Column:
    """Return the rejection reason for a parsed rating log line, or null for a valid rated event."""
    is_in_range = F.col("base_consumer.rating").between(MIN_RATING, MAX_RATING)
    return F.coalesce(rejection_reason(), F.when(~is_in_range, BAD_RATING))


def validate_archived_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate decoded lines. Rejected lines get a ``reason`` and keep ``line_text``."""
    validated = parse_events(lines).withColumn("reason", archive_rejection_reason())
    return validated.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def parse_archived_events(lines: DataFrame) -> DataFrame:
    """Parse the decoded lines of archived logs and return the valid rated events."""
    return filter_parseable_lines(
        parse_events(lines).filter(archive_rejection_reason().isNull())
    )


def build_history_pairs(archived: DataFrame, current: DataFrame) -> DataFrame:
    """Aggregate archived and current events into rating pairs, deduplicating re-appended events.

    Rows with the same event id, consumer and product count as one observation with their mean
    rating. Rows without an event id cannot be deduplicated and count as one observation each.
    """
    columns = ("event_id", *PAIR_KEY, "rating")
    old_df, new_df = (
        with_flattened_fields(df).select(*columns) for df in (archived, current)
    )
    observations = F.when(F.col("event_id").isNull(), F.count("*")).otherwise(1)
    return (
        old_df.union(new_df)
        .groupBy("event_id", *PAIR_KEY)
        .agg(observations.alias("observations"), F.avg("rating").alias("mean"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("observations").alias("rating_rows"),
            F.sum(F.col("observations") * F.col("mean")).alias("rating_sum"),
        )
    )
