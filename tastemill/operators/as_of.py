"""As-of join: match each row to the version of its key that was valid at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    VALID_FROM,
    VALID_UNTIL,
    broadcast_if_small,
    lookup,
    lookup_interval,
)
from tastemill.operators.ordering import with_preceding_aggregate, order_keys_for_sort
from tastemill.sources.workspace import checkpoint_with_metrics

SHORT_HISTORY_THRESHOLD = 64


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the values of the latest version whose ``since`` is at or before the row's ``at``.

    Timestamp ties resolve to the version with the greatest values. Keys with at most
    ``short_history`` versions use a range join that compares each row with every version. For hot
    keys with more versions, rows and versions are sorted together across as many tasks as needed.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, since)]
    history = versions.select(
        *keys, F.col(since).alias(VALID_FROM), F.struct(*value_cols).alias("_version")
    )
    version_counts = history.groupBy(*keys).count()
    hot_keys, metrics = checkpoint_with_metrics(
        version_counts.filter(F.col("count") > short_history).select(*keys),
        keys=F.count("*"),
    )
    if metrics["keys"]:
        hot_keys = broadcast_if_small(hot_keys)
        regular_dfs, hot_dfs = (
            [lookup(side, hot_keys, keys, how) for side in (df, history)]
            for how in ("left_anti", "left_semi")
        )
        matched = _lookup_by_range_join(*regular_dfs, keys, at).unionByName(
            _lookup_by_window(*hot_dfs, keys, at)
        )
    else:
        matched = _lookup_by_range_join(df, history, keys, at)
    return matched.select(*df.columns, "_version.*")


def _lookup_by_range_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    window = Window.partitionBy(*order_keys_for_sort(keys)).orderBy(
        VALID_FROM, "_version"
    )
    return lookup_interval(
        df, history.withColumn(VALID_UNTIL, F.lead(VALID_FROM).over(window)), keys, at
    )


def _lookup_by_window(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Forward-fill versions along a timeline of updates and lookups. Updates sort first on ties."""
    updates = history.groupBy(F.col(VALID_FROM).alias(at), *keys).agg(
        F.max(F.struct(VALID_FROM, "_version")).alias("_written")
    )
    timeline = updates.unionByName(
        df.select(*keys, at).distinct(), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_read", F.isnull("_written"))
    filled = with_preceding_aggregate(
        timeline, keys, [at, "_is_read"], F.max, F.col("_written"), "_newest"
    )
    return lookup(
        df, filled.filter("_is_read").select(*keys, at, "_newest._version"), [*keys, at]
    )
