"""Recompute a month's ratings when log files arrive after its rated log was written.

A rated log contains every valid event from its source files, plus a manifest of those files. Only
files missing from the manifest are parsed, regardless of age, and their events are rated together
with the existing ones. If an already processed file has changed, its whole month is reparsed.
"""

import logging
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.events import IS_VALID, purchases, valid_events
from tastemill.functions.log_paths import filter_month_lines
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.parsing import parse_events, filter_parseable_lines
from tastemill.operators.rating import (
    IS_PURCHASED,
    count_pairs,
    rate_pairs,
    with_pair_ratings,
)
from tastemill.schema import MONTH_KEY, PAIR_KEY, TABLE_SCHEMAS
from tastemill.sources import files
from tastemill.sources.logs import LogRoot
from tastemill.sources.tables import empty_table, write_table
from tastemill.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
    scratch_table,
)

logger = logging.getLogger(__name__)

_KEYS = (*MONTH_KEY, *PAIR_KEY)
_FILE_COLUMNS = ("log_month", "file_path", "size", "delivered_at")
_QUARANTINE_SCHEMA = "reason string, line_text string, file_path string"
_PAIRS_SCHEMA = (
    "log_month string, consumer_id bigint, product_id bigint, "
    "pair_rows bigint, deletions bigint, old_rating int, rating int"
)


@dataclass(frozen=True)
class Deliveries:
    """A listing of the log files delivered so far, and a reader for any subset of them."""

    listing: DataFrame
    lines_of: Callable[[DataFrame], DataFrame]

    @classmethod
    def under(cls, root: LogRoot) -> "Deliveries":
        """Build from the raw files under a root directory."""
        return cls(
            filter_month_lines(root.raw_files()),
            lambda subset: filter_month_lines(root.read_raw(subset)),
        )

    @classmethod
    def in_table(cls, lines: DataFrame) -> "Deliveries":
        """Build from a table of log lines, as returned by ``filter_month_lines``."""
        size = F.sum(F.zeroifnull(F.octet_length("line_text")) + 1).alias("size")
        listing = lines.groupBy("log_month", "file_path", "delivered_at").agg(size)
        return cls(
            listing, lambda subset: _join_on_file_path(lines, subset, "left_semi")
        )


@dataclass(frozen=True)
class _Rated:
    """The result of one backfill batch: the months written, with their events and rated pairs."""

    months: Collection[str]
    events: DataFrame
    pairs: DataFrame

    @classmethod
    def nothing(cls, spark: SparkSession) -> "_Rated":
        return cls(
            (),
            empty_table(spark, TABLE_SCHEMAS["rated_events"]),
            empty_table(spark, _PAIRS_SCHEMA),
        )


def backfill(
    root: LogRoot, deliveries: Deliveries, *later_deliveries: Deliveries
) -> DataFrame:
    """Write the rated log of every month that has new or modified files.

    Unparseable lines are added to the month's quarantine. Returns the purchased pairs whose rating
    changed; ``old_rating`` is null for pairs that were not purchased in the previous log.

    Any ``later_deliveries`` are processed as sequential batches, and only the last batch's changes
    are returned. Each batch reuses the previous one's events and counts to avoid rereading logs.
    """
    result = _Rated.nothing(root.spark)
    with ExitStack() as exit_stack:
        for batch in (deliveries, *later_deliveries):
            result = _rate_stale_months(root, batch, result, exit_stack)
    return (
        result.pairs.filter(IS_PURCHASED)
        .selectExpr(*_KEYS, "old_rating", "rating AS new_rating")
        .filter("old_rating IS DISTINCT FROM new_rating")
    )


def _rate_stale_months(
    root: LogRoot, deliveries: Deliveries, previous: _Rated, exit_stack: ExitStack
) -> _Rated:
    """Process one ``backfill`` batch. The returned events are valid until ``exit_stack`` closes."""
    manifest = root.covered_files()
    known_files = manifest.select(
        "file_path", F.struct("size", "delivered_at").alias("known")
    )
    file_status = lookup(deliveries.listing, known_files, ["file_path"], "left")
    is_new_or_modified = ~F.col("known").eqNullSafe(F.struct("size", "delivered_at"))
    file_status, metrics = checkpoint_with_metrics(
        file_status,
        outdated=F.collect_set(F.when(is_new_or_modified, F.col("log_month"))),
        changed=F.collect_set(
            F.when(is_new_or_modified & F.isnotnull("known"), F.col("log_month"))
        ),
    )
    if not (stale_months := metrics["outdated"]):
        return _Rated.nothing(root.spark)
    incremental_months = (set(stale_months) - set(metrics["changed"])) & set(
        root.covering_months()
    )
    is_incremental = F.col("log_month").isin(sorted(incremental_months))
    pending_files = file_status.filter(F.isnull("known") | ~is_incremental).filter(
        F.col("log_month").isin(stale_months)
    )
    new_manifest = (
        manifest.filter(is_incremental)
        .select(*_FILE_COLUMNS)
        .union(pending_files.select(*_FILE_COLUMNS))
    )

    new_records = parse_events(
        deliveries.lines_of(pending_files).select(*MONTH_KEY, "file_path", "line_text")
    )
    new_records = new_records.filter(f"fault IS NOT NULL OR ({IS_VALID})")
    new_records = new_records.withColumn(
        "line_text", F.when(F.isnotnull("fault"), F.col("line_text"))
    )
    reusable_months = incremental_months & set(previous.months)
    stored_events = root.read_rated_months(
        month for month in stale_months if month not in reusable_months
    )
    parsed = exit_stack.enter_context(
        scratch_table(new_records.unionByName(stored_events, allowMissingColumns=True))
    )
    _write_quarantine(root, parsed, stale_months, incremental_months, pending_files)

    is_stored = F.isnull("file_path")
    events = filter_parseable_lines(parsed.filter(~is_stored | is_incremental))
    old_rating = F.max(F.when(is_stored & ~F.col("is_deletion"), F.col("rating")))
    counts = count_pairs(
        valid_events(events), MONTH_KEY, old_rating.alias("old_rating")
    )
    rebuilt_months = (set(stale_months) - incremental_months) & set(root.rated_months())
    if reusable_months or rebuilt_months:
        superseded = parsed.filter(
            is_stored & F.col("log_month").isin(sorted(rebuilt_months))
        )
        counts = _merge_previous_counts(
            counts, previous.pairs.filter(is_incremental), superseded
        )
    pairs = rate_pairs(counts, MONTH_KEY)
    events = events.drop("file_path").unionByName(
        previous.events.filter(is_incremental)
    )
    root.write_rated_months(
        with_pair_ratings(events, pairs, MONTH_KEY), stale_months, new_manifest
    )
    return _Rated(stale_months, events, pairs)


def _merge_previous_counts(
    counts: DataFrame, previous_pairs: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Merge ``previous_pairs`` into ``counts``. ``superseded`` events supply only old ratings."""
    previous_counts = previous_pairs.selectExpr(
        *_KEYS,
        "pair_rows",
        "deletions",
        f"IF({IS_PURCHASED}, rating, NULL) AS old_rating",
    )
    old_ratings = purchases(superseded).selectExpr(*_KEYS, "rating AS old_rating")
    return (
        counts.unionByName(previous_counts)
        .unionByName(old_ratings, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            F.sum("pair_rows").alias("pair_rows"),
            F.sum("deletions").alias("deletions"),
            F.max("old_rating").alias("old_rating"),
        )
        .filter("pair_rows > 0")
    )


def _write_quarantine(
    root: LogRoot,
    parsed: DataFrame,
    months: Collection[str],
    incremental_months: Collection[str],
    batch_files: DataFrame,
) -> None:
    """Write each month's unparseable lines to its quarantine table.

    For ``incremental_months``, existing rows from files not in ``batch_files`` are retained.
    """
    unparseable = parsed.filter(F.isnotnull("fault"))
    rejected = unparseable.selectExpr(
        "fault AS reason", "line_text", "file_path", *MONTH_KEY
    )
    existing_tables = [
        root.spark.read.schema(_QUARANTINE_SCHEMA)
        .parquet(path)
        .withColumn("log_month", F.lit(month))
        for month in sorted(incremental_months)
        if files.exists(root.spark, path := root.quarantine_path(month))
    ]
    if existing_tables:
        rejected = rejected.union(
            _join_on_file_path(
                reduce(DataFrame.union, existing_tables), batch_files, "left_anti"
            )
        )
    rejected = checkpoint(rejected)
    for month in months:
        path = root.quarantine_path(month)
        month_rejects = rejected.filter(F.col("log_month") == month).drop(*MONTH_KEY)
        month_rejects, observation = observe_metrics(month_rejects, lines=F.count("*"))
        write_table(month_rejects, path)
        if observation.get["lines"]:
            logger.warning(
                "%s unreadable lines of %s are in %s",
                observation.get["lines"],
                month,
                path,
            )


def _join_on_file_path(df: DataFrame, listing: DataFrame, how: str) -> DataFrame:
    return lookup(
        df, broadcast_if_small(listing.select("file_path")), ["file_path"], how
    )
