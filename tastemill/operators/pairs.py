"""Aggregate ratings to one row per consumer-product pair, the only input that models need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.functions.segments import SEGMENT_TYPES, SegmentType, explode_segments
from tastemill.schema import PAIR_KEY, SEGMENT_KEY


def aggregate_rating_pairs(ratings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, sum and sum of squares of each pair's ratings."""
    return ratings.groupBy(*keys, *PAIR_KEY).agg(
        F.count("*").alias("rating_rows"),
        F.sum("rating").alias("rating_sum"),
        F.expr("sum(rating * rating) AS rating_squares"),
    )


def aggregate_purchase_pairs(
    purchases: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build implicit-feedback pairs, each with a single rating equal to its purchase count."""
    counts = purchases.groupBy(*keys, *PAIR_KEY).agg(F.count("*").alias("rating_sum"))
    return counts.withColumn("rating_rows", F.lit(1))


def aggregate_segment_pairs(
    rated_events: DataFrame, segment_types: Sequence[SegmentType] = SEGMENT_TYPES
) -> DataFrame:
    """Apply ``aggregate_rating_pairs`` to rated events in every segment of the given types."""
    return aggregate_rating_pairs(
        explode_segments(with_flattened_fields(rated_events), segment_types),
        SEGMENT_KEY,
    )


def aggregate_entity_totals(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the pairs' metric columns per ``side`` and ``entity_id``."""
    metric_cols = [name for name in pairs.columns if name not in (*keys, *PAIR_KEY)]
    unpivot_sql = (
        "stack(2, 'consumer', consumer_id, 'product', product_id) AS (side, entity_id)"
    )
    return (
        pairs.selectExpr(*keys, *metric_cols, unpivot_sql)
        .groupBy(*keys, "side", "entity_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
