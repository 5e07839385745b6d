"""DuckDB reference SQL for the ``ranking`` queries, using brute-force scoring of all pairs."""

from tastemill.plans.common_sql import (
    PURCHASES,
    RATINGS,
    SCORE,
    list_position_sql,
    explode_segments_sql,
)

_SCORES = f"""(
    SELECT segment_type, segment_value, consumer_id, product_id, {SCORE} AS score
    FROM consumer_factors c JOIN product_factors p USING (segment_type, segment_value))"""
_GENERAL_SCORES = f"(SELECT * FROM {_SCORES} WHERE segment_type = 'general')"
_PRODUCT_RANK_ORDER = "score DESC, product_id"

TOP_PRODUCTS = f"""
SELECT segment_type, segment_value, consumer_id,
    {list_position_sql("segment_type, segment_value, consumer_id", _PRODUCT_RANK_ORDER)}, product_id, score
FROM {_SCORES} QUALIFY list_position <= 10
"""

TOP_UNBOUGHT_PRODUCTS = f"""
SELECT consumer_id, {list_position_sql("consumer_id", _PRODUCT_RANK_ORDER)}, product_id, score
FROM {_GENERAL_SCORES} ANTI JOIN {PURCHASES} USING (consumer_id, product_id)
QUALIFY list_position <= 10
"""

TOP_MENU_PRODUCTS = f"""
WITH usual AS (
    SELECT consumer_id, store_id FROM {PURCHASES} GROUP BY consumer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY count(*) DESC, store_id) = 1)
SELECT consumer_id, {list_position_sql("consumer_id", _PRODUCT_RANK_ORDER)}, store_id, product_id, score
FROM {_GENERAL_SCORES} JOIN usual USING (consumer_id)
SEMI JOIN {PURCHASES} USING (store_id, product_id)
QUALIFY list_position <= 10
"""

AUDIENCES = f"""
SELECT product_id, {list_position_sql("product_id", "score DESC, consumer_id")}, consumer_id, score
FROM {_GENERAL_SCORES} QUALIFY list_position <= 100
"""

BEST_SELLERS = f"""
SELECT segment_type, segment_value,
    {list_position_sql("segment_type, segment_value", "buyers DESC, purchases DESC, product_id")},
    product_id, buyers, purchases
FROM (
    SELECT segment_type, segment_value, product_id, count(DISTINCT consumer_id) AS buyers,
        count(*) AS purchases
    FROM {explode_segments_sql(PURCHASES)} GROUP BY ALL)
QUALIFY list_position <= 10
"""

SIMILAR_PRODUCTS = f"""
WITH profiles AS (
    SELECT *, sqrt(sum(mean * mean) OVER (PARTITION BY product_id)) AS length
    FROM (SELECT consumer_id, product_id, avg(rating) AS mean FROM {RATINGS} GROUP BY ALL)),
cosines AS (
    SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_consumers,
        sum(a.mean * b.mean) / any_value(a.length * b.length) AS similarity
    FROM profiles a JOIN profiles b USING (consumer_id)
    WHERE a.product_id != b.product_id GROUP BY ALL)
SELECT product_id, {list_position_sql("product_id", "round(similarity, 9) DESC, similar_product_id")},
    similar_product_id, shared_consumers, similarity
FROM cosines QUALIFY list_position <= 10
"""

BOUGHT_TOGETHER = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, product_id FROM {PURCHASES} WHERE order_id != 0)),
partners AS (
    SELECT a.product_id, b.product_id AS partner_product_id, count(*) AS joint_orders,
        joint_orders / any_value(a.baskets) AS confidence,
        confidence / any_value(b.baskets / b.all_baskets) AS lift
    FROM items a JOIN items b USING (order_id)
    WHERE a.product_id != b.product_id GROUP BY a.product_id, b.product_id)
SELECT product_id, {list_position_sql("product_id", "joint_orders DESC, partner_product_id")},
    partner_product_id, joint_orders, confidence, lift
FROM partners QUALIFY list_position <= 10
"""
