"""Deterministic train/test split of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_PERCENT = 80

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def with_split(ratings: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split_name`` (``train`` or ``test``) based only on a hash of ``event_id``.

    Duplicates of an event always land in the same split, and assignments stay stable when rows are
    added or a task is retried.
    """
    digest = F.md5(F.coalesce("event_id", F.lit("")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return ratings.withColumn(
        "split_name", F.when(bucket < train_percent, "train").otherwise("test")
    )
