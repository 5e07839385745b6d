"""Reports on rating inputs and on rating changes across rules, months and runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.months import list_log_months, shifted_month
from tastemill.operators.ordering import order_keys_for_sort
from tastemill.operators.rating import (
    IS_PURCHASED,
    count_pairs,
    rate_events,
    rate_pairs,
    rate_with_running_maximum,
    with_shares,
)
from tastemill.schema import MONTH_KEY, PAIR_KEY


def compute_preference_maxima(valid_events: DataFrame) -> DataFrame:
    """Compute event volume, maximum preference and the top consumer per month and product."""
    sort_key = F.struct(
        (-F.col("absolute_preference")).alias("negated"), "consumer_id", "consumer_rows"
    )
    top_consumer = F.min(F.when(F.expr(IS_PURCHASED), sort_key))
    metrics = {
        "event_rows": F.sum("pair_rows"),
        "deletions": F.sum("deletions"),
        "consumers": F.count("*"),
        "max_preference": -top_consumer["negated"],
        "top_consumer_id": top_consumer["consumer_id"],
        "top_consumer_rows": top_consumer["consumer_rows"],
    }
    product_key = [*MONTH_KEY, "product_id"]
    return (
        with_shares(count_pairs(valid_events, MONTH_KEY), MONTH_KEY)
        .groupBy(*order_keys_for_sort(product_key))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*product_key, *metrics)
    )


def maximum_rule_differences(valid_events: DataFrame) -> DataFrame:
    """Count events per month by their ratings under the full-month and running maximum rules."""
    return (
        rate_with_running_maximum(valid_events, MONTH_KEY)
        .selectExpr(
            *MONTH_KEY, "final_rating AS whole_rating", "rating AS running_rating"
        )
        .groupBy(*MONTH_KEY, "whole_rating", "running_rating")
        .agg(F.count("*").alias("event_rows"))
    )


def count_monthly_rating_shifts(valid_events: DataFrame) -> DataFrame:
    """Count purchased pairs by month-over-month rating transition; 0 means not purchased."""
    rated_pairs = rate_pairs(count_pairs(valid_events, MONTH_KEY), MONTH_KEY).filter(
        IS_PURCHASED
    )
    months = list_log_months(valid_events)
    stack_expr = (
        "stack(2, log_month, 0, rating, next_month, rating, 0)"
        " AS (later_month, previous_rating, current_rating)"
    )
    return (
        rated_pairs.withColumn("next_month", shifted_month(months, 1))
        .selectExpr(*PAIR_KEY, stack_expr)
        .filter(F.col("later_month").isin(months[1:]))
        .groupBy(F.col("later_month").alias("log_month"), *PAIR_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("previous_rating", "current_rating"))
        )
        .groupBy("log_month", "previous_rating", "current_rating")
        .agg(F.count("*").alias("pairs"))
    )


def audit_ratings(rated_events: DataFrame) -> DataFrame:
    """Compare stored ratings with recomputed ones and count duplicate events, per month."""
    stored = F.col("stored")
    recomputed = F.col("base_consumer.rating")
    comparisons = {
        "rating_rows": F.lit(True),
        "stored_equal": stored == recomputed,
        "stored_higher": stored > recomputed,
        "stored_lower": stored < recomputed,
    }
    has_id = F.col("event_id").isNotNull()
    return (
        rate_events(
            rated_events.withColumn("stored", F.col("base_consumer.rating")), MONTH_KEY
        )
        .groupBy(*MONTH_KEY, "event_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in comparisons.items()
            ),
            (F.min(stored) != F.max(stored)).alias("conflicts"),
        )
        .groupBy(*MONTH_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in comparisons),
            F.sum(F.when(has_id, F.col("rating_rows") - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.count_if(has_id & F.col("conflicts")).alias("conflicting_events"),
        )
    )
