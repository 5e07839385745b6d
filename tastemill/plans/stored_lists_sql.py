"""DuckDB reference SQL for the ``stored_lists`` queries."""

from tastemill.plans.common_sql import (
    CURRENT_LISTS,
    DOCUMENTS,
    NEWEST_FIRST,
    PURCHASES,
    PARTITION_BY_LIST,
    VISITS,
    list_position_sql,
    explode_segments_sql,
)


def _lookup_list_as_of_sql(relation: str) -> str:
    return f"""(
    SELECT e.*, d.document_id, d.products
    FROM {explode_segments_sql(relation)} e ASOF LEFT JOIN (
        SELECT * FROM {DOCUMENTS}
        QUALIFY row_number() OVER ({PARTITION_BY_LIST}, written_at {NEWEST_FIRST}) = 1) d
    ON e.segment_type = d.segment_type AND e.segment_value = d.segment_value
        AND e.consumer_id = d.consumer_id AND e.received_at >= d.written_at)"""


_INTERSECTION_SIZE = "len(list_intersect(products, other))"
_JACCARD = f"{_INTERSECTION_SIZE} / (len(products) + len(other) - {_INTERSECTION_SIZE})"

SERVING_TABLE = f"""
SELECT segment_type, segment_value, consumer_id, document_id, written_at,
    min(written_at) OVER ({PARTITION_BY_LIST}) AS first_written_at, recommendations
FROM stored_recommendations QUALIFY row_number() OVER ({PARTITION_BY_LIST} {NEWEST_FIRST}) = 1
"""

SERVED_LISTS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS visit FROM {VISITS})
SELECT event_id, consumer_id, received_at,
    if(document_id IS NULL, 'none', segment_type) AS source_type, document_id,
    products[1] AS top_product_id
FROM {_lookup_list_as_of_sql("numbered")}
QUALIFY row_number() OVER (PARTITION BY visit ORDER BY document_id IS NULL,
    list_position(['organization', 'time_of_day', 'weekday', 'general'], segment_type)) = 1
"""

BLENDED_LISTS = f"""
WITH latest AS (
    SELECT * FROM {VISITS}
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY received_at DESC,
        organization_id DESC, week_day DESC NULLS LAST, time_of_day DESC NULLS LAST) = 1),
entries AS (
    SELECT consumer_id, unnest(products) AS product_id, generate_subscripts(products, 1) AS place
    FROM {explode_segments_sql("latest")}
    JOIN {CURRENT_LISTS} USING (segment_type, segment_value, consumer_id))
SELECT consumer_id, {list_position_sql("consumer_id", "sum(11 - place) DESC, product_id")}, product_id,
    sum(11 - place)::INTEGER AS points, count(*)::INTEGER AS list_count
FROM entries GROUP BY consumer_id, product_id QUALIFY list_position <= 10
"""

ENRICHED_FEED = f"""
WITH entries AS (
    SELECT consumer_id, generate_subscripts(recommendations, 1)::INTEGER AS list_position,
        unnest(recommendations, recursive := true)
    FROM {CURRENT_LISTS} WHERE segment_type = 'general'),
latest_sales AS (
    SELECT product_id, order_element_name AS product_name, price, currency
    FROM {PURCHASES} WHERE order_element_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY received_at DESC, price DESC, product_name DESC, currency DESC NULLS LAST) = 1)
SELECT * FROM entries LEFT JOIN latest_sales USING (product_id)
"""

COLD_START_LISTS = f"""
WITH sellers AS (
    SELECT organization_id, list(product_id ORDER BY buyers DESC, product_id)[:10] AS product_ids
    FROM (
        SELECT organization_id, product_id, count(DISTINCT consumer_id) AS buyers
        FROM {PURCHASES} GROUP BY ALL)
    GROUP BY ALL)
SELECT organization_id, consumer_id,
    consumer_id IN (SELECT consumer_id FROM stored_recommendations WHERE segment_type = 'general')
        AS has_general_list,
    coalesce(product_ids, []) AS product_ids
FROM (SELECT DISTINCT organization_id, consumer_id FROM {VISITS}) v
LEFT JOIN sellers USING (organization_id)
WHERE NOT EXISTS (
    SELECT 1 FROM stored_recommendations d
    WHERE d.segment_type = 'organization' AND d.segment_value = v.organization_id::VARCHAR
        AND d.consumer_id = v.consumer_id)
"""

RUN_AUDIT = f"""
WITH expected AS (
    SELECT run_date, unnest(['general', 'weekday', 'time_of_day', 'organization']) AS segment_type
    FROM (SELECT DISTINCT run_date FROM {DOCUMENTS})),
lists AS (
    SELECT run_date, segment_type, segment_value, consumer_id, count(*) AS copies,
        count(DISTINCT products) AS variants, min(written_at) AS began, max(written_at) AS ended
    FROM {DOCUMENTS} GROUP BY ALL)
SELECT run_date, segment_type, coalesce(sum(copies), 0)::BIGINT AS documents,
    count(DISTINCT segment_value) AS segments, count(consumer_id) AS distinct_lists,
    count(*) FILTER (variants > 1) AS conflicting_lists,
    min(began) AS first_written_at, max(ended) AS last_written_at
FROM expected LEFT JOIN lists USING (run_date, segment_type) GROUP BY ALL
"""

HIT_RATES = f"""
SELECT segment_type, segment_value, count(*) AS purchases, count(document_id) AS covered,
    count(place) AS hits, hits / nullif(covered, 0) AS hit_rate,
    coalesce(sum(1 / place), 0) / nullif(covered, 0) AS mean_reciprocal_rank
FROM (SELECT *, list_position(products, product_id) AS place FROM {_lookup_list_as_of_sql(PURCHASES)})
GROUP BY segment_type, segment_value
"""

CHANGES_BETWEEN_RUNS = f"""
WITH daily AS (
    SELECT * FROM {DOCUMENTS} QUALIFY row_number() OVER ({PARTITION_BY_LIST}, run_date {NEWEST_FIRST}) = 1)
SELECT segment_type, segment_value, run_date, count(*) AS compared,
    count(*) FILTER (products[1] = other[1]) AS same_top,
    count(*) FILTER (products = other) AS unchanged, avg({_JACCARD}) AS mean_jaccard
FROM (SELECT *, lag(products) OVER ({PARTITION_BY_LIST} ORDER BY run_date) AS other FROM daily)
WHERE other IS NOT NULL GROUP BY ALL
"""

OVERLAP_WITH_GENERAL = f"""
SELECT segment_type, segment_value, count(*) AS consumers, count(other) AS compared,
    count(*) FILTER (products[1] = other[1]) AS same_top,
    count(other) FILTER ({_INTERSECTION_SIZE} = 0) AS no_overlap, avg({_JACCARD}) AS mean_jaccard
FROM {CURRENT_LISTS} LEFT JOIN (
    SELECT consumer_id, products AS other FROM {CURRENT_LISTS} WHERE segment_type = 'general')
    USING (consumer_id)
WHERE segment_type != 'general' GROUP BY ALL
"""

CATALOG_EXPOSURE = f"""
WITH sold AS (
    SELECT DISTINCT segment_type, segment_value, product_id, true AS is_sold
    FROM {explode_segments_sql(PURCHASES)}),
listed AS (
    SELECT *, count(*) AS lists
    FROM (SELECT segment_type, segment_value, unnest(products) AS product_id FROM {CURRENT_LISTS})
    GROUP BY ALL),
ranked AS (
    SELECT segment_type, segment_value, is_sold, coalesce(lists, 0) AS x,
        row_number() OVER (PARTITION BY segment_type, segment_value, is_sold ORDER BY x) AS i,
        count(is_sold) OVER (PARTITION BY segment_type, segment_value) AS n
    FROM sold FULL JOIN listed USING (segment_type, segment_value, product_id))
SELECT segment_type, segment_value, n AS catalog_products,
    count(is_sold) FILTER (x > 0) AS exposed_products,
    count(*) FILTER (is_sold IS NULL) AS unsold_products,
    sum((2 * i - n - 1) * x) FILTER (is_sold) / nullif(sum(n * x) FILTER (is_sold), 0) AS gini
FROM ranked WHERE n > 0 GROUP BY ALL
"""

_LIST_ENTRIES = f"""(
    SELECT segment_type, segment_value, consumer_id, unnest(recommendations) AS entry,
        unnest(products) AS product_id, generate_subscripts(products, 1)::INTEGER AS list_position
    FROM {CURRENT_LISTS})"""
_PURCHASED_PAIRS = (
    f"(SELECT DISTINCT consumer_id, product_id, true AS is_bought FROM {PURCHASES})"
)

NOVELTY = f"""
SELECT segment_type, segment_value, count(DISTINCT consumer_id) AS lists,
    count(is_bought) FILTER (list_position = 1) AS bought_tops,
    count(*) AS entries, count(is_bought) AS bought_entries,
    (entries - bought_entries) / entries AS novelty
FROM {_LIST_ENTRIES} LEFT JOIN {_PURCHASED_PAIRS} USING (consumer_id, product_id)
GROUP BY segment_type, segment_value
"""

LISTS_OF_SELLING_PRODUCTS = f"""
WITH selling AS (
    SELECT DISTINCT product_id, true AS is_selling FROM {PURCHASES}
    QUALIFY received_at > max(received_at) OVER () - INTERVAL 30 DAY)
SELECT segment_type, segment_value, consumer_id, count(*) - count(is_selling) AS withdrawn,
    coalesce(list(entry ORDER BY list_position) FILTER (is_selling), []) AS recommendations
FROM {_LIST_ENTRIES} LEFT JOIN selling USING (product_id)
GROUP BY segment_type, segment_value, consumer_id
"""

EXPLAINED_LISTS = f"""
WITH vectors AS (
    SELECT product_id, features::DOUBLE[] AS v FROM product_factors
    WHERE segment_type = 'general' AND list_dot_product(v, v) > 0),
entries AS (
    SELECT consumer_id, list_position, product_id FROM {_LIST_ENTRIES} WHERE segment_type = 'general'),
reasons AS (
    SELECT e.consumer_id, list_position, b.product_id AS because_product_id,
        list_cosine_similarity(listed.v, bought.v) AS similarity
    FROM entries e
    JOIN {_PURCHASED_PAIRS} b ON e.consumer_id = b.consumer_id AND e.product_id != b.product_id
    JOIN vectors listed ON listed.product_id = e.product_id
    JOIN vectors bought ON bought.product_id = b.product_id
    WHERE similarity > 0
    QUALIFY row_number() OVER (
        PARTITION BY e.consumer_id, list_position ORDER BY similarity DESC, b.product_id) = 1)
SELECT * FROM entries LEFT JOIN reasons USING (consumer_id, list_position)
"""

REFRESH_QUEUE = f"""
SELECT segment_type, segment_value, consumer_id, written_at,
    count(*) AS new_purchases, max(received_at) AS last_purchase_at
FROM {explode_segments_sql(PURCHASES)}
LEFT JOIN {CURRENT_LISTS} USING (segment_type, segment_value, consumer_id)
WHERE coalesce(received_at > written_at, true) GROUP BY ALL HAVING new_purchases >= 3
"""
