"""Incrementally update monthly consumer-product ratings from an event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.events import valid_events
from tastemill.functions.rating import preference_to_rating, relative_preference
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.months import month_number
from tastemill.operators.rating import (
    purchased_pair_preference,
    count_pairs,
    with_shares,
)
from tastemill.schema import MONTH_KEY, PAIR_KEY
from tastemill.sources.merge_table import MergeTable, make_sum_combiner
from tastemill.sources.workspace import checkpoint
from tastemill.streaming.job import STREAM, StreamJob, keep_latest_batch

_PAIR_KEYS = (*MONTH_KEY, *PAIR_KEY)
_CONSUMER_KEYS = (*MONTH_KEY, "consumer_id")
_PRODUCT_KEYS = (*MONTH_KEY, "product_id")
_COUNT_COLUMNS = ("pair_rows", "deletions")
_PAIR_STATS_COLUMNS = (*_PAIR_KEYS, *_COUNT_COLUMNS, "preference")


class PairRatingsJob(StreamJob):
    """Upserts a table of counts and ratings per month, consumer and product.

    An event changes all of its consumer's preferences, and also other consumers' ratings if a
    product's maximum preference changes. Each micro-batch recomputes only the affected pairs. A
    second table counts buyers per product and distinct preference, so the maximum can be found
    without scanning the pairs, even when it decreases. Both tables are partitioned by month, and
    a micro-batch reads only the partitions it affects.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._ratings = MergeTable(
            spark,
            self._path("ratings"),
            "log_month string, consumer_id bigint, product_id bigint, batch_id bigint, "
            "pair_rows bigint, deletions bigint, preference float, rating int",
            keep_latest_batch(*_PAIR_KEYS),
            month_number(),
        )
        self._buyers = MergeTable(
            spark,
            self._path("buyers"),
            "log_month string, product_id bigint, preference float, buyers bigint",
            make_sum_combiner(*_PRODUCT_KEYS, "preference"),
            month_number(),
        )

    def read(self) -> DataFrame:
        """Return ``pair_rows``, ``deletions`` and ``rating`` for every pair."""
        return self._ratings.read().select(*_PAIR_KEYS, *_COUNT_COLUMNS, "rating")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        events = valid_events(source).select(*_PAIR_KEYS, "is_deletion")
        return events.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ratings.contains(STREAM, batch_id):
            return
        batch_counts = checkpoint(count_pairs(batch_df, MONTH_KEY))
        active_consumers = batch_counts.select(*_CONSUMER_KEYS).distinct()
        old_pairs = checkpoint(self._ratings.read(among=active_consumers))
        counts = make_sum_combiner(*_PAIR_KEYS)(
            old_pairs.select(*_PAIR_KEYS, *_COUNT_COLUMNS).unionByName(batch_counts)
        )
        preference = purchased_pair_preference().cast("float").alias("preference")
        new_pairs = checkpoint(
            with_shares(counts, MONTH_KEY).select(
                *_PAIR_KEYS, *_COUNT_COLUMNS, preference
            )
        )

        maxima = self._update_maxima(old_pairs, new_pairs, batch_id)
        pairs_to_rescale = self._ratings.read(
            among=maxima.filter("has_moved").select(*_PRODUCT_KEYS)
        )
        inactive_pairs = lookup(
            pairs_to_rescale.select(*_PAIR_STATS_COLUMNS),
            active_consumers,
            _CONSUMER_KEYS,
            "left_anti",
        )
        rating = preference_to_rating(
            relative_preference(F.col("preference"), F.col("maximum"))
        )
        updates = lookup(
            new_pairs.unionByName(inactive_pairs),
            broadcast_if_small(maxima),
            _PRODUCT_KEYS,
        ).select(
            *_PAIR_STATS_COLUMNS,
            rating.alias("rating"),
            F.lit(batch_id).alias("batch_id"),
        )
        self._ratings.merge_batch(updates, STREAM, batch_id)

    def _update_maxima(
        self, old_pairs: DataFrame, new_pairs: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update buyer counts and return each affected product's ``maximum`` and ``has_moved`` flag.

        The previous maximum is derived by subtracting this batch's deltas, so replaying the batch
        after a restart gives the same result.
        """
        keys = (*_PRODUCT_KEYS, "preference")
        changes = old_pairs.selectExpr(*keys, "-1 AS buyers").union(
            new_pairs.selectExpr(*keys, "1")
        )
        deltas = checkpoint(make_sum_combiner(*keys)(changes))
        self._buyers.merge_batch(deltas, STREAM, batch_id)
        buyer_counts = self._buyers.read(among=deltas.select(*_PRODUCT_KEYS).distinct())
        counts_with_deltas = lookup(
            buyer_counts, deltas.toDF(*keys, "gained"), keys, "left"
        )
        new_max = "max(IF(buyers > 0, preference, NULL))"
        old_max = "max(IF(buyers > coalesce(gained, 0), preference, NULL))"
        agg_exprs = (
            f"{new_max} AS maximum",
            f"{new_max} IS DISTINCT FROM {old_max} AS has_moved",
        )
        return checkpoint(
            counts_with_deltas.groupBy(*_PRODUCT_KEYS).agg(*map(F.expr, agg_exprs))
        )
