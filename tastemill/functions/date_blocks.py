"""Derive date parts from an event's ``local_date_time``, overriding the producer's values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.schema import DATE_BLOCK_SCHEMA

# Labels for the four six-hour buckets of a day, starting at midnight.
TIMES_OF_DAY = ["night", "morning", "afternoon", "evening"]

_LOCAL_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def local_time() -> Column:
    """Parse ``local_date_time`` in the format 2024-08-02T07:30:29, returning null if invalid."""
    text = F.col("event_date_block.local_date_time")
    return F.when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def date_parts(local_ts: Column) -> dict[str, Column]:
    """Derive date block fields from a local timestamp, using ISO weeks with Monday as day 1."""
    return {
        "year": F.year(local_ts),
        "quarter": F.quarter(local_ts),
        "month": F.month(local_ts),
        "week": F.weekofyear(local_ts),
        "hour": F.hour(local_ts),
        "week_day": F.weekday(local_ts) + 1,
        "time_of_day": F.get(F.lit(TIMES_OF_DAY), (F.hour(local_ts) / 6).cast("int")),
    }


def with_repaired_date_blocks(events: DataFrame) -> DataFrame:
    """Recompute each date block from its local timestamp and flag changes in ``is_repaired``.

    Blocks without a valid local timestamp are left unchanged. ``epoch_milli`` is never recomputed,
    because the producer's time zone is unknown.
    """
    original = F.col("event_date_block")
    local_ts = F.col("_local")
    repaired = F.col("_repaired")
    parts = date_parts(local_ts)
    derived = F.struct(
        *(
            parts.get(name, original[name]).alias(name)
            for name in DATE_BLOCK_SCHEMA.names
        )
    )
    return (
        events.withColumn("_local", local_time())
        .withColumn(
            "_repaired", F.when(local_ts.isNotNull(), derived).otherwise(original)
        )
        .withColumns(
            {
                "event_date_block": repaired,
                "is_repaired": ~repaired.eqNullSafe(original),
            }
        )
        .drop("_local", "_repaired")
    )
