"""Skew-resistant ordered operations that never load an entire group into one task."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.kernels.batches import CombineFn, reduce_runs
from tastemill.sources.workspace import checkpoint


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so that Spark sorts by the highest-cardinality key first.

    Windows sort their input, as do aggregates of strings, structs and arrays. Sorting is fast when
    the leading key has high cardinality, such as an id rather than a month or segment type.
    """
    return list(reversed(keys))


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``list_position``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``k`` rows
    from each upstream task.
    """
    position = F.row_number().over(
        Window.partitionBy(*order_keys_for_sort(keys)).orderBy(*order)
    )
    return df.withColumn("list_position", position).filter(F.col("list_position") <= k)


def collect_ranked_list(item_col: str) -> Column:
    """Return an aggregate that collects ``top_k`` output into one ranked array per group."""
    return F.sort_array(F.collect_list(F.struct("list_position", item_col)))[item_col]


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's maximum row, plus the named ``aggregates`` over the whole group.

    Rows are compared by ``columns`` from left to right, with nulls lowest.
    """
    max_row = F.max(F.struct(*columns)).alias("_greatest")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    grouped = df.groupBy(*order_keys_for_sort(keys)).agg(max_row, *agg_exprs)
    return grouped.select(*keys, "_greatest.*", *aggregates)


def reduce_by_key(
    partials: DataFrame, keys: Sequence[str], combine: CombineFn
) -> DataFrame:
    """Reduce partial results to one row per key using an associative ``combine`` kernel.

    Rows stream through the kernel in batches, so no task holds all of a key's rows at once.
    """
    partitioned = partials.repartition(*keys).sortWithinPartitions(
        *order_keys_for_sort(keys)
    )
    return partitioned.mapInArrow(
        partial(reduce_runs, keys=keys, combine=combine), partials.schema
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum or maximum of ``value`` over the group's preceding rows, or null if none.

    Rows are split into range partitions of similar size. Only the per-partition aggregates are
    shuffled to a single task, which computes each partition's starting offset. ``order`` must be
    unique within each group.
    """

    def aggregate_preceding(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*order_keys_for_sort(partition_cols)).orderBy(
            *order_cols
        )
        return agg_fn(F.col("_value")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    range_keys = ["_range", *keys]
    # Range bounds are sampled, so checkpoint to give both downstream branches the same bounds.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumns({"_value": value, "_is_row": F.lit(True)})
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(agg_fn(F.col("_value")).alias("_value"))
        .withColumns(
            {"_value": aggregate_preceding(keys, "_range"), "_is_row": F.lit(False)}
        )
    )
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumn(output_col, aggregate_preceding(range_keys, "_is_row", *order))
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, starting at 0."""
    return with_preceding_aggregate(df, keys, order, F.sum, value, output_col).fillna(
        {output_col: 0}
    )


def with_dense_index(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Assign a 0-based, 32-bit ``dense_index`` to each group's distinct ids in ascending order.

    Raises an error instead of overflowing if a group has too many ids for a 32-bit index.
    """
    indexed = with_preceding_sum(df, keys, id_cols, F.lit(1), "dense_index")
    overflow_error = F.raise_error("more ids than a 32-bit index can number")
    return indexed.withColumn(
        "dense_index", F.coalesce(F.col("dense_index").try_cast("int"), overflow_error)
    )
