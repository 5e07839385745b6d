"""Segments: subsets of events that are each used to train a separate model.

A segment is a (``segment_type``, ``segment_value``) pair of strings. Values are not normalized:
0 is a distinct value, and case and whitespace are significant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentType:
    """A segmentation dimension and the collection that stores its recommendations."""

    name: str
    collection: str
    column: str | None = None
    value_type: str = "string"

    @property
    def value_sql(self) -> str:
        """SQL for an event's segment value, using the columns from ``with_flattened_fields``."""
        return f"CAST({self.column} AS STRING)" if self.column else "'all'"

    @property
    def segment_sql(self) -> str:
        """SQL for an event's ``segment_type`` and ``segment_value``, as a struct."""
        return (
            f"struct('{self.name}' AS segment_type, {self.value_sql} AS segment_value)"
        )

    def matches(self) -> Column:
        """Check whether a row's segment is of this type."""
        return F.col("segment_type") == self.name

    def typed_value(self) -> Column:
        """Cast ``segment_value`` to ``value_type``, returning null if the cast fails."""
        return F.col("segment_value").try_cast(self.value_type)


# The four segment types. The serving layer depends on these collection names.
GENERAL = SegmentType("general", "userGeneralRecommendations")
WEEKDAY = SegmentType("weekday", "userWeekDayRecommendations", "week_day", "bigint")
TIME_OF_DAY = SegmentType("time_of_day", "userTimeOfDayRecommendations", "time_of_day")
ORGANIZATION = SegmentType(
    "organization", "userOrganizationRecommendations", "organization_id", "bigint"
)
SEGMENT_TYPES = (GENERAL, WEEKDAY, TIME_OF_DAY, ORGANIZATION)


def explode_segments(
    df: DataFrame, types: Sequence[SegmentType] = SEGMENT_TYPES
) -> DataFrame:
    """Explode each row into one row per segment, dropping null segment values."""
    segments_sql = ", ".join(segment_type.segment_sql for segment_type in types)
    return df.selectExpr("*", f"inline(array({segments_sql}))").filter(
        "segment_value IS NOT NULL"
    )


def segment_type_ordinal() -> Column:
    """Return the 1-based position of ``segment_type`` in ``SEGMENT_TYPES``, or 0 if unknown."""
    names = F.lit([segment_type.name for segment_type in SEGMENT_TYPES])
    return F.zeroifnull(F.array_position(names, F.col("segment_type")))


def explode_segment_types() -> Column:
    """Generate one row per ``segment_type``, so reports can include types with no data."""
    return F.explode(
        F.lit([segment_type.name for segment_type in SEGMENT_TYPES])
    ).alias("segment_type")
