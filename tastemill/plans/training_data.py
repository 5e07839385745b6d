"""Queries that prepare and profile model training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.segments import explode_segments
from tastemill.jobs.metrics import append_report
from tastemill.operators.components import find_rating_components
from tastemill.operators.holdout import with_split
from tastemill.operators.ordering import with_dense_index
from tastemill.operators.pairs import aggregate_entity_totals, aggregate_segment_pairs
from tastemill.reports.segments import compute_collection_counts, profile_segments
from tastemill.schema import PAIR_KEY, SEGMENT_KEY
from tastemill.sources.segment_tables import write_by_segment
from tastemill.sources.tables import read_table, write_table
from tastemill.sources.workspace import output_path


def segment_rating_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the consumer-product rating matrix by segment, so segments can be read separately."""
    matrix = (
        explode_segments(_ratings(spark, data_dir))
        .groupBy(*SEGMENT_KEY, *PAIR_KEY)
        .agg(
            F.count("*").alias("rating_rows"),
            F.sum("rating").alias("rating_sum"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
    return write_by_segment(
        matrix, output_path(spark, output_dir, "rating_matrix"), PAIR_KEY
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, sparsity and rating distribution of each modeled segment."""
    return profile_segments(
        aggregate_segment_pairs(read_table(spark, data_dir, "rated_events"))
    )


def model_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a full model run's input and output counts per collection to the metrics table."""
    segment_ratings = explode_segments(_ratings(spark, data_dir)).selectExpr(
        *SEGMENT_KEY, *PAIR_KEY, "1 AS rating_rows"
    )
    report = compute_collection_counts(
        aggregate_entity_totals(segment_ratings, SEGMENT_KEY)
    )
    return append_report(report, output_path(spark, output_dir, "model_run_metrics"))


def dense_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping from 64-bit IDs to contiguous 32-bit indexes, for tools that require them."""
    ratings = _ratings(spark, data_dir).selectExpr(*PAIR_KEY, "1 AS rating_rows")
    index = with_dense_index(
        aggregate_entity_totals(ratings), ["side"], ["entity_id"]
    ).selectExpr("side", "entity_id AS source_id", "dense_index", "rating_rows")
    return write_table(index, output_path(spark, output_dir, "id_index"), ["side"])


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 train/test split of the ratings."""
    split_ratings = with_split(
        _ratings(spark, data_dir).select("event_id", *PAIR_KEY, "rating")
    )
    return write_table(
        split_ratings, output_path(spark, output_dir, "holdout"), ["split_name"]
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each segment's consumer-product graph.

    Scores between consumers and products in different components are not meaningful.
    """
    pairs = aggregate_segment_pairs(read_table(spark, data_dir, "rated_events"))
    return find_rating_components(
        pairs.select(*SEGMENT_KEY, *PAIR_KEY, "rating_rows"), SEGMENT_KEY
    )


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_flattened_fields(read_table(spark, data_dir, "rated_events"))
