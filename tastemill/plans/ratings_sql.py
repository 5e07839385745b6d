"""DuckDB reference SQL for the ``ratings`` queries on typed tables."""

from tastemill.plans.common_sql import (
    RATINGS,
    VALID_EVENTS,
    preferences_sql,
    rating_sql,
    explode_segments_sql,
)

_ALL_TIME_PREFERENCES = preferences_sql(VALID_EVENTS)
_MONTHLY_PREFERENCES = preferences_sql(VALID_EVENTS, "log_month,")
_RUNNING_MAX_PREFERENCES = f"""(
    SELECT *, max(ap) FILTER (NOT is_deletion) OVER (
        PARTITION BY log_month, product_id
        ORDER BY epoch_milli NULLS FIRST, event_id NULLS FIRST) AS running_ap
    FROM {_MONTHLY_PREFERENCES})"""

RATED_EVENTS = f"""
SELECT * EXCLUDE (consumer_id, rating, epoch_milli, week_day, time_of_day, is_deletion,
        pair_rows, consumer_rows, ap, max_ap)
    REPLACE (struct_update(base_consumer, rating := {rating_sql()}) AS base_consumer)
FROM {_ALL_TIME_PREFERENCES}
"""

RUNNING_RATINGS = f"""
SELECT log_month, event_id, consumer_id, product_id, {rating_sql("running_ap")} AS rating
FROM {_RUNNING_MAX_PREFERENCES}
"""

PAIR_PREFERENCES = f"""
SELECT consumer_id, product_id, pair_rows, count(*) FILTER (is_deletion) AS deletions,
    consumer_rows, pair_rows / consumer_rows AS purchase_share, ap AS absolute_preference,
    max((ap::FLOAT / max_ap::FLOAT)::FLOAT) FILTER (NOT is_deletion) AS relative_preference
FROM {_ALL_TIME_PREFERENCES} GROUP BY ALL
"""

SEGMENT_PAIR_RATINGS = f"""
SELECT segment_type, segment_value, consumer_id, product_id, pair_rows, consumer_rows,
    max({rating_sql()}) AS rating
FROM {preferences_sql(explode_segments_sql(VALID_EVENTS), "segment_type, segment_value,")} GROUP BY ALL
"""

PRODUCT_MAXIMA = f"""
SELECT log_month, product_id, count(*) AS event_rows, count(*) FILTER (is_deletion) AS deletions,
    count(DISTINCT consumer_id) AS consumers, max_ap AS max_preference,
    first(consumer_id ORDER BY ap DESC, consumer_id) FILTER (NOT is_deletion) AS top_consumer_id,
    first(consumer_rows ORDER BY ap DESC, consumer_id) FILTER (NOT is_deletion)
        AS top_consumer_rows
FROM {_MONTHLY_PREFERENCES} GROUP BY ALL
"""

MAXIMUM_RULE_DIFFERENCES = f"""
SELECT log_month, {rating_sql()} AS whole_rating, {rating_sql("running_ap")} AS running_rating,
    count(*) AS event_rows
FROM {_RUNNING_MAX_PREFERENCES} GROUP BY ALL
"""

MONTHLY_SHIFTS = f"""
WITH purchased AS (
    SELECT DISTINCT log_month, consumer_id, product_id, {rating_sql()} AS rating
    FROM {_MONTHLY_PREFERENCES} WHERE NOT is_deletion),
steps AS (
    SELECT log_month AS later, lag(log_month) OVER (ORDER BY log_month) AS earlier
    FROM (SELECT DISTINCT log_month FROM {VALID_EVENTS}) QUALIFY earlier IS NOT NULL),
old AS (SELECT * FROM purchased JOIN steps ON log_month = earlier),
new AS (SELECT * FROM purchased JOIN steps ON log_month = later)
SELECT later AS log_month, coalesce(old.rating, 0) AS previous_rating,
    coalesce(new.rating, 0) AS current_rating, count(*) AS pairs
FROM old FULL JOIN new USING (later, consumer_id, product_id) GROUP BY ALL
"""

STORED_RATING_AUDIT = f"""
SELECT log_month, count(*) AS rating_rows,
    count(*) FILTER (rating = fresh) AS stored_equal,
    count(*) FILTER (rating > fresh) AS stored_higher,
    count(*) FILTER (rating < fresh) AS stored_lower,
    count(event_id) - count(DISTINCT event_id) AS repeated_rows,
    count(DISTINCT event_id) FILTER (variants > 1) AS conflicting_events
FROM (
    SELECT *, {rating_sql()} AS fresh,
        count(DISTINCT rating) OVER (PARTITION BY log_month, event_id) AS variants
    FROM {preferences_sql(RATINGS, "log_month,")})
GROUP BY ALL
"""

ALL_TIME_PAIR_RATINGS = f"""
SELECT consumer_id, product_id, pair_rows, count(*) FILTER (is_deletion) AS deletions,
    min(log_month) AS first_month, max(log_month) AS last_month, max({rating_sql()}) AS rating
FROM {_ALL_TIME_PREFERENCES} GROUP BY ALL
"""

RATINGS_AGAINST_REGULARS = f"""
SELECT consumer_id, product_id, consumer_rows, max({rating_sql()}) AS rating,
    least(5, max({rating_sql("coalesce(regular_ap, max_ap)")})) AS regular_rating
FROM (
    SELECT *, max(ap) FILTER (NOT is_deletion AND consumer_rows >= 10)
        OVER (PARTITION BY product_id) AS regular_ap
    FROM {_ALL_TIME_PREFERENCES})
GROUP BY consumer_id, product_id, consumer_rows
"""
