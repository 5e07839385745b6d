"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def as_utc(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def epoch_millis(timestamp: Column) -> Column:
    """Convert ``timestamp`` to milliseconds since the Unix epoch, rounded down."""
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(20, 6)")
    return F.floor(seconds * 1000).cast("bigint")


def timestamp_text(timestamp: Column) -> Column:
    """Format a timestamp like ``2024-08-02 02:08:33.42``.

    Trailing zeros are trimmed, but at least one fractional digit is kept.
    """
    text = timestamp.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
