"""Implicit ratings based on a consumer's purchase share, relative to the product's maximum.

Events are first counted per consumer-product pair. All later steps operate on those pairs, so the
events themselves are shuffled at most once, to join the ratings back.

``period`` lists the grouping columns, such as ``log_month``; each group is rated independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.events import valid_events, with_nested_rating
from tastemill.functions.rating import (
    MAX_RATING,
    MIN_RATING,
    absolute_preference,
    preference_to_rating,
    relative_preference,
)
from tastemill.operators.as_of import lookup_as_of
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.ordering import order_keys_for_sort
from tastemill.schema import PAIR_KEY
from tastemill.sources.workspace import checkpoint

IS_PURCHASED = "pair_rows > deletions"
EVENT_ORDER = ("epoch_milli", "event_id")
MIN_REGULAR_CONSUMER_ROWS = 10


def count_pairs(
    valid_df: DataFrame, period: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``pair_rows`` (all events), ``deletions`` and ``extra_aggs`` by period and pair."""
    return valid_df.groupBy(*period, *PAIR_KEY).agg(
        F.count("*").alias("pair_rows"),
        F.count_if("is_deletion").alias("deletions"),
        *extra_aggs
    )


def with_shares(counts: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Add ``consumer_rows``, ``purchase_share`` and ``absolute_preference`` to pair counts.

    Each window partition is bounded by the catalog size, regardless of the consumer's event count.
    """
    consumer_window = Window.partitionBy(*order_keys_for_sort([*period, "consumer_id"]))
    share = F.col("pair_rows") / F.col("consumer_rows")
    return counts.withColumn(
        "consumer_rows", F.sum("pair_rows").over(consumer_window)
    ).withColumns(
        {"purchase_share": share, "absolute_preference": absolute_preference(share)}
    )


def purchased_pair_preference() -> Column:
    """Return a pair's preference from ``with_shares``, or null if it has only deletions."""
    return F.when(F.expr(IS_PURCHASED), F.col("absolute_preference"))


def rate_pairs(counts: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Add the shares, ``relative_preference`` and ``rating`` to pair counts.

    Shares include deletions. A deletion-only pair is excluded from its product's maximum, has a
    null relative preference and is rated 1.
    """
    with_maxima = _with_product_maxima(
        with_shares(counts, period), period, _maximum=F.max(purchased_pair_preference())
    )
    relative = relative_preference(purchased_pair_preference(), F.col("_maximum"))
    rated = with_maxima.withColumns(
        {"relative_preference": relative, "rating": preference_to_rating(relative)}
    )
    return rated.drop("_maximum")


def rate_pairs_against_regulars(
    counts: DataFrame,
    period: Sequence[str] = (),
    min_events: int = MIN_REGULAR_CONSUMER_ROWS,
) -> DataFrame:
    """Add the shares, the standard ``rating`` and a ``regular_rating`` to pair counts.

    A one-time buyer has a share of 1, which lowers every other rating of that product. For
    ``regular_rating``, the product maximum is taken over buyers with at least ``min_events``
    events, or all buyers if none qualify. Preferences above that maximum are rated 5.
    """
    preference = purchased_pair_preference()
    regular_max = F.max(F.when(F.col("consumer_rows") >= min_events, preference))
    maxima = {
        "_usual": F.max(preference),
        "_regular": F.coalesce(regular_max, F.max(preference)),
    }
    rating, regular_rating = (
        preference_to_rating(relative_preference(preference, F.col(name)))
        for name in maxima
    )
    return (
        _with_product_maxima(with_shares(counts, period), period, **maxima)
        .withColumns(
            {
                "rating": rating,
                "regular_rating": F.least(regular_rating, F.lit(MAX_RATING)),
            }
        )
        .drop(*maxima)
    )


def rate_events(events: DataFrame, period: Sequence[str] = ()) -> DataFrame:
    """Return the valid events with ``base_consumer.rating`` set and other columns unchanged."""
    pairs = rate_pairs(count_pairs(valid_events(events), period), period)
    return with_pair_ratings(events, pairs, period)


def with_pair_ratings(
    events: DataFrame, pairs: DataFrame, period: Sequence[str] = ()
) -> DataFrame:
    """Rate events like ``rate_events``, reusing the ``rate_pairs`` output for the same events."""
    valid_df = valid_events(events)
    join_keys = [*period, *PAIR_KEY]
    joined = lookup(
        valid_df,
        pairs.select(*join_keys, F.col("rating").alias("pair_rating")),
        join_keys,
    )
    rating = F.when(F.col("is_deletion"), MIN_RATING).otherwise(F.col("pair_rating"))
    return with_nested_rating(joined.withColumn("rating", rating)).select(
        *events.columns
    )


def rate_with_running_maximum(
    valid_df: DataFrame,
    period: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
    restart: Sequence[str] = (),
) -> DataFrame:
    """Rate each valid event against the running maximum preference for its product.

    Events are ordered by ``order``, nulls first, and ties share the same running maximum. The
    maximum resets for each value of the ``restart`` columns, while shares always cover the whole
    period. Sets ``rating`` and adds ``final_rating``, which uses the final maximum.

    No task sorts a product's events. The running maximum is a step function whose change points
    are derived from the first purchase at each distinct preference. Preferences are fractions, so
    n events yield only about n^(2/3) distinct values. An as-of join, which scales to any number of
    change points, then matches each event to its step.
    """
    pair_keys = [*period, *restart, *PAIR_KEY]
    product_keys = [*period, *restart, "product_id"]
    events = valid_df.withColumn("_position", F.struct(*order))
    first_purchase = F.min(F.when(~F.col("is_deletion"), F.col("_position"))).alias(
        "_first"
    )
    counts = count_pairs(events, [*period, *restart], first_purchase)
    if restart:
        period_counts = counts.groupBy(*period, *PAIR_KEY).agg(
            F.sum("pair_rows").alias("pair_rows")
        )
        shares = lookup(
            counts.drop("pair_rows"),
            with_shares(period_counts, period),
            [*period, *PAIR_KEY],
        )
    else:
        shares = with_shares(counts, period)
    pairs = checkpoint(
        shares.selectExpr(*pair_keys, "_first", "float(absolute_preference) AS _own")
    )

    product_window = Window.partitionBy(*order_keys_for_sort(product_keys)).orderBy(
        F.desc("_running")
    )
    superseded_at = F.min("_first").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change_points = checkpoint(
        pairs.filter("_first IS NOT NULL")
        .groupBy(*order_keys_for_sort(product_keys), F.col("_own").alias("_running"))
        .agg(F.min("_first").alias("_first"))
        .withColumns(
            {
                "_outdone": superseded_at,
                "_final": F.max("_running").over(product_window),
            }
        )
        .filter("_outdone IS NULL OR _first < _outdone")
        .drop("_outdone")
    )
    events = lookup(events, pairs.drop("_first"), pair_keys)

    def compute_rating(max_col: str) -> Column:
        preference = F.when(~F.col("is_deletion"), F.col("_own"))
        return preference_to_rating(relative_preference(preference, F.col(max_col)))

    return (
        lookup_as_of(
            events, change_points, product_keys, at="_position", since="_first"
        )
        .withColumns(
            {
                "rating": compute_rating("_running"),
                "final_rating": compute_rating("_final"),
            }
        )
        .drop("_own", "_position", "_running", "_final")
    )


def _with_product_maxima(
    shares: DataFrame, period: Sequence[str], **maxima: Column
) -> DataFrame:
    """Compute the named aggregates per period and product, and join them back to each pair."""
    product_keys = [*period, "product_id"]
    agg_exprs = (expr.alias(name) for name, expr in maxima.items())
    shares = checkpoint(shares)
    return lookup(
        shares,
        broadcast_if_small(shares.groupBy(*product_keys).agg(*agg_exprs)),
        product_keys,
    )
