"""Convert a consumer's purchase share into an implicit rating from 1 to 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the rating scale.
MIN_RATING = 1
MAX_RATING = 5


def absolute_preference(share: Column) -> Column:
    """Return ``ln(1 + share)`` for a product's ``share`` of the consumer's events."""
    return F.log(share + 1)


def relative_preference(preference: Column, max_preference: Column) -> Column:
    """Normalize a preference by the product's maximum preference, in 32-bit floats."""
    return (preference.cast("float") / max_preference.cast("float")).cast("float")


def preference_to_rating(preference: Column) -> Column:
    """Convert a relative preference to a rating. Null marks a deletion and maps to the minimum.

    The multiplication must use 32-bit floats: in double precision, 5 times the float nearest to
    0.2 is slightly greater than 1 and would round up to a rating of 2.
    """
    scaled = F.lit(MAX_RATING).cast("float") * preference
    return F.coalesce(F.ceil(scaled).cast("int"), F.lit(MIN_RATING))
