"""Queries that derive ratings from purchase shares, and explain or audit them."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.events import valid_events
from tastemill.functions.log_paths import is_late, filter_month_lines
from tastemill.functions.segments import explode_segments
from tastemill.jobs.backfill import Deliveries, backfill
from tastemill.jobs.merges import merge_pair_ratings
from tastemill.operators.parsing import parse_events, filter_parseable_lines
from tastemill.operators.rating import (
    count_pairs,
    rate_events,
    rate_pairs,
    rate_pairs_against_regulars,
    rate_with_running_maximum,
)
from tastemill.reports.ratings import (
    audit_ratings,
    maximum_rule_differences,
    count_monthly_rating_shifts,
    compute_preference_maxima,
)
from tastemill.schema import MONTH_KEY, PAIR_KEY, SEGMENT_KEY
from tastemill.sources.logs import LogRoot
from tastemill.sources.tables import read_lines, read_table
from tastemill.sources.workspace import checkpoint, output_path


def rate_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the nested rating of each valid event, treating the whole table as one period."""
    return rate_events(read_table(spark, data_dir, "order_events"))


def rate_with_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each event against its product's running maximum preference within the month."""
    rated = rate_with_running_maximum(_read_valid_events(spark, data_dir), MONTH_KEY)
    return rated.select(*MONTH_KEY, "event_id", *PAIR_KEY, "rating")


def consumer_product_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, purchase share and preferences used to rate each consumer-product pair."""
    return rate_pairs(count_pairs(_read_valid_events(spark, data_dir))).drop("rating")


def rate_within_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate pairs from per-segment purchase shares, so that ratings also reflect context."""
    counts = count_pairs(
        explode_segments(_read_valid_events(spark, data_dir)), SEGMENT_KEY
    )
    rated = rate_pairs(counts, SEGMENT_KEY)
    return rated.select(*SEGMENT_KEY, *PAIR_KEY, "pair_rows", "consumer_rows", "rating")


def rate_against_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair ratings alongside ratings normalized against regular consumers.

    The latter keep one-time visitors from skewing the rating scale.
    """
    rated = rate_pairs_against_regulars(
        count_pairs(_read_valid_events(spark, data_dir))
    )
    return rated.select(*PAIR_KEY, "consumer_rows", "rating", "regular_rating")


def product_preference_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum preference (the rating scale) and its consumer per product and month."""
    return compute_preference_maxima(_read_valid_events(spark, data_dir))


def compare_maximum_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how ratings differ between running-maximum and monthly-maximum normalization."""
    return maximum_rule_differences(_read_valid_events(spark, data_dir))


def rating_shift_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings added, changed and dropped month over month, to guide retraining frequency."""
    return count_monthly_rating_shifts(_read_valid_events(spark, data_dir))


def audit_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored ratings with recomputed ones and count duplicate rows from reruns."""
    return audit_ratings(read_table(spark, data_dir, "rated_events"))


def merge_monthly_pair_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update all-time ratings incrementally by merging each new month into the stored counts."""
    events = read_table(spark, data_dir, "order_events")
    return merge_pair_ratings(events, output_path(spark, output_dir, "pair_ratings"))


def rerate_after_late_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rate each month from on-time files, backfill months with late files, and return the diff."""
    log_root = LogRoot(spark, output_path(spark, output_dir, "rated_logs"))
    lines = filter_month_lines(read_lines(spark, data_dir))
    return backfill(
        log_root,
        Deliveries.in_table(lines.filter(~is_late())),
        Deliveries.in_table(lines),
    )


def replay_split_dependent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the ratings of a legacy run, which reset the running maximum per input file."""
    id_cols = [*MONTH_KEY, "file_path", "line_no", "event_id", *PAIR_KEY]
    events = filter_parseable_lines(
        parse_events(filter_month_lines(read_lines(spark, data_dir)))
    )
    valid = checkpoint(valid_events(events).select(*id_cols, "is_deletion"))
    rated = rate_with_running_maximum(
        valid, MONTH_KEY, order=["line_no"], restart=["file_path"]
    )
    return rated.select(*id_cols, "rating")


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "order_events"))
