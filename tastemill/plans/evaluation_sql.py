"""DuckDB reference SQL for the only ``evaluation`` query that does not fit a model."""

from tastemill.plans.common_sql import RATINGS, SCORE, explode_segments_sql

SAVED_MODEL_ERRORS = f"""
SELECT segment_type, segment_value, log_month, count(*) AS rating_rows,
    count(*) FILTER (c.features IS NULL) AS unknown_consumer_rows,
    count(*) FILTER (p.features IS NULL) AS unknown_product_rows,
    count({SCORE}) AS scored_rows,
    sqrt(avg(pow({SCORE} - rating, 2))) AS rmse,
    avg(abs({SCORE} - rating)) AS mae
FROM {explode_segments_sql(RATINGS)}
LEFT JOIN consumer_factors c USING (segment_type, segment_value, consumer_id)
LEFT JOIN product_factors p USING (segment_type, segment_value, product_id)
GROUP BY ALL
"""
