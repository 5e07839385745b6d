"""Segment tables, partitioned so that one segment can be read without a full scan.

Segment values are arbitrary strings whose cardinality can reach millions, so they are unsuitable
as partition keys. Tables are partitioned by segment type and a hash bucket of the value, and each
file is sorted by value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.tables import write_table

NUM_BUCKETS = 16

_PARTITION_COLUMNS = ("segment_type", "value_bucket")


def write_by_segment(df: DataFrame, path: str, range_cols: Sequence[str]) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table.

    Large segments are range-partitioned by ``range_cols``, with one write task per range.
    """
    bucketed_df = df.withColumn("value_bucket", _bucket(F.col("segment_value")))
    partitioned_df = bucketed_df.repartitionByRange(
        *_PARTITION_COLUMNS, "segment_value", *range_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *_PARTITION_COLUMNS, "segment_value"
    )
    return write_table(sorted_df, path, _PARTITION_COLUMNS).drop("value_bucket")


def read_segment(
    spark: SparkSession, path: str, segment_type: str, segment_value: str
) -> DataFrame:
    """Read one segment from a table written by ``write_by_segment``."""
    segment_filter = (
        (F.col("segment_type") == segment_type)
        & (F.col("value_bucket") == _bucket(F.lit(segment_value)))
        & (F.col("segment_value") == segment_value)
    )
    return spark.read.parquet(path).filter(segment_filter).drop("value_bucket")


def _bucket(value: Column) -> Column:
    return F.pmod(F.hash(value), F.lit(NUM_BUCKETS))
