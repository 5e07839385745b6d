"""DuckDB reference SQL for the ``training_data`` queries."""

from tastemill.plans.common_sql import RATINGS, explode_segments_sql

_SEGMENTED_RATINGS = explode_segments_sql(RATINGS)

RATING_MATRIX = f"""
SELECT segment_type, segment_value, consumer_id, product_id, count(*) AS rating_rows,
    sum(rating)::BIGINT AS rating_sum, min(rating) AS min_rating, max(rating) AS max_rating
FROM {_SEGMENTED_RATINGS} GROUP BY ALL
"""

SEGMENT_PROFILES = f"""
SELECT segment_type, segment_value, count(*) AS rating_rows,
    count(DISTINCT consumer_id) AS consumers, count(DISTINCT product_id) AS products,
    count(DISTINCT (consumer_id, product_id)) AS pairs, pairs / (consumers * products) AS density,
    avg(rating) AS mean_rating, stddev_pop(rating) AS rating_stddev,
    count(DISTINCT consumer_id) FILTER (own_products < 10) AS thin_consumers
FROM (
    SELECT *, count(DISTINCT product_id) OVER (
        PARTITION BY segment_type, segment_value, consumer_id) AS own_products
    FROM {_SEGMENTED_RATINGS})
GROUP BY segment_type, segment_value
"""

COLLECTION_COUNTS = f"""
WITH sizes AS (
    SELECT segment_type, segment_value, count(*) AS used, count(DISTINCT consumer_id) AS consumers,
        least(10, count(DISTINCT product_id)) AS list_size
    FROM {_SEGMENTED_RATINGS} GROUP BY ALL)
SELECT segment_type, count(segment_value) AS segments,
    coalesce(sum(used), 0)::BIGINT AS rows_used,
    (SELECT count(*) FROM rated_events) - rows_used AS rows_left_out,
    coalesce(sum(consumers), 0)::BIGINT AS documents,
    coalesce(sum(consumers * list_size), 0)::BIGINT AS list_entries
FROM (VALUES ('general'), ('weekday'), ('time_of_day'), ('organization')) AS types(segment_type)
LEFT JOIN sizes USING (segment_type) GROUP BY segment_type
"""

ID_INDEX = f"""
SELECT side, source_id,
    (row_number() OVER (PARTITION BY side ORDER BY source_id) - 1)::INTEGER AS dense_index,
    count(*) AS rating_rows
FROM (
    SELECT 'consumer' AS side, consumer_id AS source_id FROM {RATINGS}
    UNION ALL SELECT 'product', product_id FROM rated_events)
GROUP BY side, source_id
"""

SPLIT_RATINGS = f"""
SELECT event_id, consumer_id, product_id, rating,
    if(('0x' || md5(coalesce(event_id, ''))[:8])::BIGINT % 100 >= 80, 'test', 'train') AS split_name
FROM {RATINGS}
"""
