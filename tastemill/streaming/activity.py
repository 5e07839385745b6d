"""Event-time aggregations that accept arbitrarily late events.

With unbounded lateness, a state store would retain every window indefinitely. These jobs store
their counts in time-partitioned tables instead, and each batch updates only the affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.events import IS_VALID, purchases, with_flattened_fields
from tastemill.functions.times import DAY_MILLIS, HOUR_MILLIS, epoch_millis
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_k
from tastemill.schema import LIST_SIZE
from tastemill.sources.merge_table import MergeTable, make_sum_combiner
from tastemill.sources.workspace import checkpoint
from tastemill.streaming.job import STREAM, StreamJob, keep_latest_batch

LATE_AFTER_MILLIS = HOUR_MILLIS
WINDOW_DAYS = 7
PERIOD_DAYS = 28
NUM_PERIODS = 256

_DAY_OFFSETS = range(0, WINDOW_DAYS * DAY_MILLIS, DAY_MILLIS)
_WINDOW_KEY = ("organization_id", "window_start_milli")


class HourlyActivity(StreamJob):
    """Counts events, valid events, deletions and late arrivals per organization and hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "organization_id bigint, hour_start_milli bigint, "
            "event_rows bigint, valid_events bigint, deletions bigint, late_rows bigint"
        )
        combine = make_sum_combiner("organization_id", "hour_start_milli")
        partition = _period_partition("hour_start_milli")
        self._counts = MergeTable(
            spark, self._path("counts"), schema, combine, partition
        )

    def read(self) -> DataFrame:
        """Return the hourly counts per organization."""
        return self._counts.read()

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        is_late = epoch_millis(F.col("received_at")) - LATE_AFTER_MILLIS > F.col(
            "epoch_milli"
        )
        timestamped_events = with_flattened_fields(source).filter("epoch_milli > 0")
        increments = timestamped_events.select(
            "organization_id",
            _truncate_event_time(HOUR_MILLIS).alias("hour_start_milli"),
            F.lit(1).alias("event_rows"),
            F.expr(f"int({IS_VALID}) AS valid_events"),
            F.expr(f"int({IS_VALID} AND is_deletion) AS deletions"),
            is_late.cast("int").alias("late_rows"),
        )
        return increments.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._counts.merge_batch(
                batch_df, STREAM, batch_id
            )
        )


class TrendingProducts(StreamJob):
    """Maintains each organization's best sellers per midnight-aligned, seven-day sliding window."""

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_SIZE) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._daily = MergeTable(
            spark,
            self._path("daily_sales"),
            "organization_id bigint, day_start_milli bigint, product_id bigint, purchases bigint",
            make_sum_combiner("organization_id", "day_start_milli", "product_id"),
            _period_partition("day_start_milli"),
        )
        self._lists = MergeTable(
            spark,
            self._path("lists"),
            "organization_id bigint, window_start_milli bigint, list_position int, "
            "batch_id bigint, product_id bigint, purchases bigint",
            keep_latest_batch(*_WINDOW_KEY, "list_position"),
            _period_partition("window_start_milli"),
        )

    def read(self) -> DataFrame:
        """Return the product rankings, with one row per list position."""
        return self._lists.read().drop("batch_id")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        sales = purchases(source).filter("epoch_milli > 0")
        sales_with_day = sales.select(
            "organization_id",
            _truncate_event_time(DAY_MILLIS).alias("day_start_milli"),
            "product_id",
        )
        return sales_with_day.writeStream.foreachBatch(self._add_sales)

    def _add_sales(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's daily sales counts, then re-rank only the affected windows."""
        daily_sales = checkpoint(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("purchases"))
        )
        self._daily.merge_batch(daily_sales, STREAM, batch_id)
        affected_windows = (
            _explode_days_to_windows(daily_sales).select(*_WINDOW_KEY).distinct()
        )
        days = (
            _explode_windows_to_days(affected_windows)
            .select("organization_id", "day_start_milli")
            .distinct()
        )
        window_totals = (
            lookup(
                _explode_days_to_windows(self._daily.read(among=days)),
                affected_windows,
                _WINDOW_KEY,
                "left_semi",
            )
            .groupBy(*_WINDOW_KEY, "product_id")
            .agg(F.sum("purchases").alias("purchases"))
        )
        # Rankings never shrink, so upserting by list position leaves no stale rows.
        rankings = top_k(
            window_totals, _WINDOW_KEY, [F.desc("purchases"), "product_id"], self._k
        )
        self._lists.merge_batch(
            rankings.withColumn("batch_id", F.lit(batch_id)), STREAM, batch_id
        )


def _period_partition(millis_col: str) -> Column:
    """Map a timestamp to a partition ID. IDs wrap around to cap the partitions outliers can add."""
    return F.expr(
        f"pmod(coalesce({millis_col}, 0) div {PERIOD_DAYS * DAY_MILLIS}, {NUM_PERIODS})"
    )


def _truncate_event_time(interval_millis: int) -> Column:
    return F.expr(f"epoch_milli - epoch_milli % {interval_millis}")


def _explode_days_to_windows(daily_sales: DataFrame) -> DataFrame:
    start_exprs = ", ".join(f"day_start_milli - {offset}" for offset in _DAY_OFFSETS)
    return daily_sales.selectExpr(
        "*", f"explode(array({start_exprs})) AS window_start_milli"
    )


def _explode_windows_to_days(windows: DataFrame) -> DataFrame:
    start_exprs = ", ".join(
        f"try_add(window_start_milli, {offset})" for offset in _DAY_OFFSETS
    )
    return windows.selectExpr("*", f"explode(array({start_exprs})) AS day_start_milli")
