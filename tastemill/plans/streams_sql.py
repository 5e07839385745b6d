"""DuckDB reference SQL for the final tables of the ``streams`` queries over their full input."""

from tastemill.plans.common_sql import (
    CURRENT_LISTS,
    EVENTS,
    NEWEST_FIRST,
    PURCHASES,
    PARTITION_BY_LIST,
    IS_VALID,
    VALID_EVENTS,
    list_position_sql,
    preferences_sql,
    rating_sql,
)

DISTINCT_EVENTS = f"""
WITH fields AS (SELECT * EXCLUDE (log_month, received_at) FROM {EVENTS})
SELECT event_id, consumer_id, product_id, price, discount
FROM (
    SELECT DISTINCT * FROM fields WHERE event_id IS NOT NULL
    UNION ALL SELECT * FROM fields WHERE event_id IS NULL)
"""

MONTHLY_PAIR_RATINGS = f"""
SELECT log_month, consumer_id, product_id, pair_rows, max({rating_sql()}) AS rating
FROM {preferences_sql(VALID_EVENTS, "log_month,")} GROUP BY ALL
"""

HOURLY_ACTIVITY = f"""
SELECT organization_id, epoch_milli // 3600000 * 3600000 AS hour_start_milli,
    count(*) AS event_rows, count(*) FILTER ({IS_VALID}) AS valid_events,
    count(*) FILTER ({IS_VALID} AND is_deletion) AS deletions,
    count(*) FILTER (epoch_us(received_at) // 1000 - epoch_milli > 3600000) AS late_rows
FROM {EVENTS} WHERE epoch_milli > 0 GROUP BY ALL
"""

TRENDING_PRODUCTS = f"""
SELECT organization_id, window_start_milli,
    {list_position_sql("organization_id, window_start_milli", "count(*) DESC, product_id")},
    product_id, count(*) AS purchases
FROM (
    SELECT organization_id, product_id,
        (epoch_milli // 86400000 - unnest(range(7))) * 86400000 AS window_start_milli
    FROM {PURCHASES} WHERE epoch_milli > 0)
GROUP BY organization_id, window_start_milli, product_id QUALIFY list_position <= 10
"""

NEXT_OFFERS = f"""
SELECT event_id, consumer_id, product_id, coalesce(local_offer, general_offer) AS offer_product_id,
    CASE WHEN local_offer IS NOT NULL THEN 'organization'
        WHEN general_offer IS NOT NULL THEN 'general' ELSE 'none' END AS source_type
FROM (
    SELECT e.*, [p FOR p IN o.products IF p != e.product_id][1] AS local_offer,
        [p FOR p IN g.products IF p != e.product_id][1] AS general_offer
    FROM {PURCHASES} e
    LEFT JOIN {CURRENT_LISTS} o ON o.segment_type = 'organization'
        AND o.segment_value = e.organization_id::VARCHAR AND o.consumer_id = e.consumer_id
    LEFT JOIN {CURRENT_LISTS} g ON g.segment_type = 'general' AND g.consumer_id = e.consumer_id)
"""

COUNTED_CURRENT_LISTS = f"""
SELECT segment_type, segment_value, consumer_id, document_id, written_at,
    count(*) OVER ({PARTITION_BY_LIST}) AS documents, recommendations
FROM stored_recommendations QUALIFY row_number() OVER ({PARTITION_BY_LIST} {NEWEST_FIRST}) = 1
"""
