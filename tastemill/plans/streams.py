"""Queries that read a table as a stream, process all available data, and return the stored result.

Rerunning a query with the same ``output_dir`` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.segments import GENERAL
from tastemill.schema import PAIR_KEY
from tastemill.sources.models import PRODUCT_TABLE
from tastemill.sources.tables import read_table, stream_table
from tastemill.sources.workspace import output_path
from tastemill.streaming.activity import HourlyActivity, TrendingProducts
from tastemill.streaming.intake import EventDeduplicator, LogIngestion
from tastemill.streaming.lists import (
    LatestRecommendationsJob,
    AddOnOffersJob,
    RecommendationRefreshJob,
)
from tastemill.streaming.ratings import PairRatingsJob


def stream_log_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate log lines as they arrive, instead of in a monthly batch."""
    job = LogIngestion(spark, output_path(spark, output_dir, "log_intake"))
    events = with_flattened_fields(
        job.catch_up(stream_table(spark, data_dir, "log_lines"))
    )
    return events.select(
        "file_path", "line_no", "log_month", "event_id", *PAIR_KEY, "is_deletion"
    )


def stream_distinct_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered events so they do not inflate purchase shares."""
    job = EventDeduplicator(spark, output_path(spark, output_dir, "distinct_events"))
    events = with_flattened_fields(
        job.catch_up(stream_table(spark, data_dir, "order_events"))
    )
    return events.select("event_id", *PAIR_KEY, "price", "discount")


def stream_pair_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly pair ratings incrementally as events arrive."""
    job = PairRatingsJob(spark, output_path(spark, output_dir, "monthly_ratings"))
    return job.catch_up(stream_table(spark, data_dir, "order_events")).drop("deletions")


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events, deletions and late arrivals per organization and hour of event time."""
    job = HourlyActivity(spark, output_path(spark, output_dir, "hourly_activity"))
    return job.catch_up(stream_table(spark, data_dir, "order_events"))


def stream_trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each organization's 10 best sellers over a 7-day window that slides daily."""
    job = TrendingProducts(spark, output_path(spark, output_dir, "trending_products"))
    return job.catch_up(stream_table(spark, data_dir, "order_events"))


def stream_next_product_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select one add-on offer from the consumer's stored lists for each incoming purchase."""
    documents = read_table(spark, data_dir, "stored_recommendations")
    job = AddOnOffersJob(
        spark, output_path(spark, output_dir, "next_offers"), documents
    )
    return job.catch_up(stream_table(spark, data_dir, "order_events"))


def stream_current_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the serving table as documents are appended to the collections."""
    job = LatestRecommendationsJob(
        spark, output_path(spark, output_dir, "streamed_lists")
    )
    return job.catch_up(stream_table(spark, data_dir, "stored_recommendations"))


def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a consumer's top 10 as new ratings arrive, keeping saved product factors fixed."""
    product_factors = read_table(spark, data_dir, PRODUCT_TABLE).filter(
        GENERAL.matches()
    )
    job = RecommendationRefreshJob(
        spark, output_path(spark, output_dir, "refreshed_lists"), product_factors
    )
    return job.catch_up(stream_table(spark, data_dir, "rated_events"))
