"""Helpers for log months. ``YYMM`` has at most 1,200 values, so they are safe to collect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_log_months(df: DataFrame) -> list[str]:
    """Return the distinct ``log_month`` values in ascending order."""
    return sorted(row.log_month for row in df.select("log_month").distinct().collect())


def month_number(month_col: str = "log_month") -> Column:
    """Cast a month column to the integer partition value used in stored tables."""
    return F.col(month_col).cast("int")


def shifted_month(months: Sequence[str], offset: int) -> Column:
    """Return the entry of ``months`` at ``offset`` from ``log_month``, or null if out of range."""
    month_array = F.lit(list(months)).cast("array<string>")
    index = F.array_position(month_array, F.col("log_month")) - 1
    return F.get(month_array, (index + offset).cast("int"))
