"""Skew-resistant joins for data in which a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.sources.workspace import checkpoint_with_metrics

VALID_FROM = "_since"
VALID_UNTIL = "_until"
NUM_SALTS = 32
BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``df`` using a null-safe join on ``keys``.

    Spark broadcasts ``table`` if it considers it small enough. The join key is a hash of ``keys``,
    and the actual values are compared afterwards. For a large ``table``, this has two benefits:

    * Each side gets its own shuffle, even if ``table`` was just grouped by ``keys``. Adaptive query
      execution needs this to split a hot key's rows across several tasks.
    * Both sides are sorted by a single number, several times faster than by string columns.
    """
    left_types = dict(df.dtypes)
    right_types = dict(table.dtypes)
    if mismatched := [name for name in keys if left_types[name] != right_types[name]]:
        raise TypeError(
            f"keys must have the same type on both sides to hash alike: {mismatched}"
        )
    key, right_key = F.struct(*keys), F.col("_key")
    right = table.select(
        key.alias("_key"), *(name for name in table.columns if name not in keys)
    )
    # Use between() because Spark would treat an equality as a second join key.
    condition = (F.xxhash64(*keys) == F.xxhash64(right_key)) & key.between(
        right_key, right_key
    )
    return df.join(right, condition if where is None else condition & where, how).drop(
        "_key"
    )


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if its size as JSON is within ``limit_bytes``.

    Use this for tables that may have few keys, such as one row per segment. Spark would only detect
    that they are small after shuffling the other side of the join into equally few partitions.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))
    table, metrics = checkpoint_with_metrics(table, size=size)
    return F.broadcast(table) if (metrics["size"] or 0) <= limit_bytes else table


def lookup_salted(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted ``lookup`` for stateful streams, where Spark does not split hot keys itself.

    ``table`` is replicated ``NUM_SALTS`` times. Each input partition of ``df`` joins one replica.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    replicated = table.withColumn("_salt", F.explode(F.lit(list(range(NUM_SALTS)))))
    return lookup(salted, replicated, [*keys, "_salt"]).drop("_salt")


def lookup_interval(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each row to the ``[VALID_FROM, VALID_UNTIL)`` interval containing ``time_col``.

    A null ``VALID_UNTIL`` is open-ended. Each row is compared with every interval for its key, so
    the number of intervals per key must be small.
    """
    in_range = F.expr(
        f"{time_col} >= {VALID_FROM} AND ({VALID_UNTIL} IS NULL OR {time_col} < {VALID_UNTIL})"
    )
    return lookup(df, intervals, keys, "left", in_range).drop(VALID_FROM, VALID_UNTIL)
