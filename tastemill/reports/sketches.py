"""Approximate reports that use mergeable sketches, combined map-side, instead of exact counts."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.segments import explode_segments
from tastemill.operators.rating import IS_PURCHASED, count_pairs, with_shares
from tastemill.schema import MONTH_KEY, PAIR_KEY, SEGMENT_KEY

# A theta sketch keeps the 2^13 lowest hashes: exact below that cardinality, with about 1.1 % error
# above it. The estimate depends only on the set of ids, not on their order or on duplicates.
SKETCH_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000
# With this many counters, a frequent-items sketch has an error below 0.1 % of the total row count.
HOT_KEY_COUNTERS = 10_000
HOT_KEY_MIN_SHARE = 0.0075
NUM_MERGE_BUCKETS = 1024

_CARDINALITY_COLUMNS = ("consumers", "products", "pairs")
_KEY_TYPES = ("consumer", "product", "store")


def summarise_segments(valid_events: DataFrame) -> DataFrame:
    """Compute ``event_rows`` and consumer, product and pair sketches per segment and month."""
    id_cols = (F.col("consumer_id"), F.col("product_id"), F.xxhash64(*PAIR_KEY))
    sketches = (F.theta_sketch_agg(id_col, SKETCH_BITS) for id_col in id_cols)
    return (
        explode_segments(valid_events)
        .withColumn("_merger", _merge_bucket())
        .groupBy(*SEGMENT_KEY, *MONTH_KEY, "_merger")
        .agg(
            F.count("*").alias("event_rows"),
            *(
                sketch.alias(name)
                for name, sketch in zip(_CARDINALITY_COLUMNS, sketches, strict=True)
            ),
        )
        .groupBy(*SEGMENT_KEY, *MONTH_KEY)
        .agg(
            F.sum("event_rows").alias("event_rows"),
            *(
                F.theta_union_agg(name, SKETCH_BITS).alias(name)
                for name in _CARDINALITY_COLUMNS
            ),
        )
    )


def estimate_segment_sizes(summaries: DataFrame) -> DataFrame:
    """Estimate segment cardinalities from the sketches per ``span``: each month and ``all``."""
    return (
        summaries.withColumn("span", F.explode(F.array("log_month", F.lit("all"))))
        .groupBy(*SEGMENT_KEY, "span")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in _CARDINALITY_COLUMNS
            ),
        )
    )


def estimate_share_quantiles(valid_events: DataFrame) -> DataFrame:
    """Compute buyer count, maximum purchase share and approximate share quantiles per product."""
    estimates = F.percentile_approx(
        "purchase_share", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_shares(count_pairs(valid_events))
        .filter(IS_PURCHASED)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("buyers"),
            F.max("purchase_share").alias("max_share"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_hot_keys(
    valid_events: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find consumers, products and stores whose estimated event share is at least ``min_share``."""
    sketches = (
        F.expr(
            f"approx_top_k_accumulate({key_type}_id, {HOT_KEY_COUNTERS}) AS {key_type}"
        )
        for key_type in _KEY_TYPES
    )
    merge_exprs = (
        f"approx_top_k_combine({key_type}, {HOT_KEY_COUNTERS}) AS {key_type}"
        for key_type in _KEY_TYPES
    )
    top_k_entries = ", ".join(
        f"'{key_type}', approx_top_k_estimate({key_type}, {ceil(2 / min_share)})"
        for key_type in _KEY_TYPES
    )
    return (
        valid_events.withColumn("_merger", _merge_bucket())
        .groupBy("_merger")
        .agg(F.count("*").alias("total_rows"), *sketches)
        .groupBy(F.lit(True))
        .agg(F.sum("total_rows").alias("total_rows"), *map(F.expr, merge_exprs))
        .selectExpr(f"map({top_k_entries}) AS leaders", "total_rows")
        .selectExpr("explode(leaders) AS (key_type, ids)", "total_rows")
        .selectExpr("key_type", "inline(ids) AS (key_id, estimated_rows)", "total_rows")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )


def _merge_bucket() -> Column:
    """Return a task's first-stage merge bucket, so that no single task merges every sketch."""
    return F.spark_partition_id() % NUM_MERGE_BUCKETS
