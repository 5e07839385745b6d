"""Validate the producer-supplied date parts that the weekday and time-of-day models depend on."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.date_blocks import date_parts, local_time
from tastemill.functions.events import with_flattened_fields
from tastemill.functions.times import HOUR_MILLIS, epoch_millis

MAX_ZONE_OFFSET_MILLIS = 14 * HOUR_MILLIS

_CALENDAR_PARTS = ("year", "quarter", "month", "week", "hour")


def audit_date_blocks(events: DataFrame) -> DataFrame:
    """Count missing, unparseable and inconsistent date blocks per organization and month."""
    date_block = F.col("event_date_block")
    local_ts = F.col("_local")
    expected = date_parts(local_ts)
    local_as_utc_millis = epoch_millis(local_ts)
    calendar_checks = (
        F.coalesce(date_block[part], F.lit(0)) == expected[part]
        for part in _CALENDAR_PARTS
    )
    consistency_checks = {
        "wrong_week_day": F.col("week_day") == expected["week_day"],
        "wrong_time_of_day": F.col("time_of_day").eqNullSafe(expected["time_of_day"]),
        "wrong_calendar": reduce(and_, calendar_checks),
        "wrong_epoch": F.col("epoch_milli").between(
            local_as_utc_millis - MAX_ZONE_OFFSET_MILLIS,
            local_as_utc_millis + MAX_ZONE_OFFSET_MILLIS,
        ),
    }
    return (
        with_flattened_fields(events)
        .withColumn("_local", local_time())
        .groupBy("organization_id", "log_month")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_if(date_block.isNull()).alias("no_block"),
            F.count_if(date_block.isNotNull() & local_ts.isNull()).alias("bad_text"),
            *(
                F.count_if(local_ts.isNotNull() & ~is_consistent).alias(name)
                for name, is_consistent in consistency_checks.items()
            ),
        )
    )
