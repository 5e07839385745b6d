"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def flatten_events_sql(table: str, condition: str = "true") -> str:
    """Build a subquery that filters ``table`` by ``condition`` and flattens nested event fields."""
    return f"""(
    SELECT *,
        CASE WHEN base_consumer IS NOT NULL THEN coalesce(base_consumer.consumer_id, 0) END
            AS consumer_id,
        base_consumer.rating AS rating,
        CASE WHEN event_date_block IS NOT NULL THEN coalesce(event_date_block.epoch_milli, 0) END
            AS epoch_milli,
        CASE WHEN event_date_block IS NOT NULL THEN coalesce(event_date_block.week_day, 0) END
            AS week_day,
        event_date_block.time_of_day AS time_of_day,
        order_element_change_type IS NOT DISTINCT FROM 'DELETION' AS is_deletion
    FROM {table} WHERE {condition})"""


def explode_segments_sql(relation: str) -> str:
    """Build a subquery that explodes each row of ``relation`` into one row per segment."""
    return f"""(
    SELECT * FROM (
        SELECT *,
            unnest(['general', 'weekday', 'time_of_day', 'organization']) AS segment_type,
            unnest(['all', week_day::VARCHAR, time_of_day, organization_id::VARCHAR])
                AS segment_value
        FROM {relation})
    WHERE segment_value IS NOT NULL)"""


def preferences_sql(relation: str, period_cols: str = "") -> str:
    """Build a subquery adding counts, preference ``ap`` and per-product ``max_ap`` to valid events.

    ``period_cols`` lists extra window partition columns, each followed by a comma.
    """
    return f"""(
    SELECT *, max(ap) FILTER (NOT is_deletion) OVER (PARTITION BY {period_cols} product_id) AS max_ap
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY {period_cols} consumer_id, product_id) AS pair_rows,
            count(*) OVER (PARTITION BY {period_cols} consumer_id) AS consumer_rows,
            ln(1 + pair_rows / consumer_rows) AS ap
        FROM {relation}))"""


def rating_sql(max_expr: str = "max_ap") -> str:
    """Build the rating expression for a row of ``preferences_sql``."""
    return f"if(is_deletion, 1, ceil(5::FLOAT * (ap::FLOAT / {max_expr}::FLOAT)::FLOAT))::INTEGER"


def list_position_sql(partition_by: str, order_by: str) -> str:
    """Build the ``list_position`` expression, which numbers the rows in each partition."""
    window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    return f"(row_number() OVER ({window}))::INTEGER AS list_position"


IS_VALID = "base_consumer IS NOT NULL AND product_id != 0"
EVENTS = flatten_events_sql("order_events")
VISITS = flatten_events_sql("order_events", "base_consumer IS NOT NULL")
VALID_EVENTS = flatten_events_sql("order_events", IS_VALID)
PURCHASES = f"(SELECT * FROM {VALID_EVENTS} WHERE NOT is_deletion)"
RATINGS = flatten_events_sql("rated_events")

DOCUMENTS = """(
    SELECT *, written_at::DATE AS run_date, [r.product_id FOR r IN recommendations] AS products
    FROM stored_recommendations)"""
NEWEST_FIRST = "ORDER BY written_at DESC, document_id DESC"
PARTITION_BY_LIST = "PARTITION BY segment_type, segment_value, consumer_id"
CURRENT_LISTS = f"""(
    SELECT * FROM {DOCUMENTS} QUALIFY row_number() OVER ({PARTITION_BY_LIST} {NEWEST_FIRST}) = 1)"""

SCORE = "list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[])"
