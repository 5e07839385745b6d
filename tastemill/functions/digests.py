"""Checksums for testing dataset equality without a row-by-row comparison."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum_agg(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
