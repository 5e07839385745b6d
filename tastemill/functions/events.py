"""Filter events and flatten their nested fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Change type of an order line that was removed from its order. Must match exactly.
DELETION = "DELETION"

IS_VALID = "base_consumer IS NOT NULL AND product_id != 0"


def _numeric_field_sql(struct: str, field: str) -> str:
    return f"IF({struct} IS NULL, NULL, coalesce({struct}.{field}, 0)) AS {field}"


def with_flattened_fields(events: DataFrame) -> DataFrame:
    """Add the nested fields that jobs use as top-level columns, plus an ``is_deletion`` flag.

    Null numeric fields in a non-null struct default to 0. Catalyst prunes unused fields all the
    way down to the Parquet scan.
    """
    return events.selectExpr(
        "*",
        _numeric_field_sql("base_consumer", "consumer_id"),
        _numeric_field_sql("base_consumer", "rating"),
        _numeric_field_sql("event_date_block", "epoch_milli"),
        _numeric_field_sql("event_date_block", "week_day"),
        "event_date_block.time_of_day AS time_of_day",
        f"order_element_change_type <=> '{DELETION}' AS is_deletion",
    )


def visits(events: DataFrame) -> DataFrame:
    """Return events that have a consumer, with or without a product."""
    return with_flattened_fields(events.filter("base_consumer IS NOT NULL"))


def valid_events(events: DataFrame) -> DataFrame:
    """Return events that can be rated: those with both a consumer and a product."""
    return with_flattened_fields(events.filter(IS_VALID))


def purchases(events: DataFrame) -> DataFrame:
    """Return valid events, excluding deletions."""
    return valid_events(events).filter("NOT is_deletion")


def with_nested_rating(rated_events: DataFrame) -> DataFrame:
    """Copy the ``rating`` column into ``base_consumer`` to match the rated log schema."""
    return rated_events.withColumn(
        "base_consumer", F.col("base_consumer").withField("rating", F.col("rating"))
    )
