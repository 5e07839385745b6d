"""DuckDB reference SQL for some of the ``events`` queries."""

from tastemill.plans.common_sql import EVENTS

LATEST_DELIVERIES = f"""
SELECT event_id, consumer_id, product_id, price, discount, received_at,
    if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS deliveries
FROM {EVENTS}
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, discount DESC, price DESC, product_id DESC,
        consumer_id DESC NULLS LAST) = 1
"""

_PARSED_DATE_BLOCKS = rf"""(
    SELECT *, event_date_block AS b,
        CASE WHEN regexp_full_match(
                event_date_block.local_date_time, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(event_date_block.local_date_time, '%Y-%m-%dT%H:%M:%S') END AS t,
        CASE WHEN hour(t) < 6 THEN 'night' WHEN hour(t) < 12 THEN 'morning'
            WHEN hour(t) < 18 THEN 'afternoon' ELSE 'evening' END AS true_time_of_day
    FROM {EVENTS})"""

DATE_BLOCK_FAULTS = f"""
SELECT organization_id, log_month, count(*) AS event_rows,
    count(*) FILTER (b IS NULL) AS no_block,
    count(*) FILTER (b IS NOT NULL AND t IS NULL) AS bad_text,
    count(t) FILTER (week_day != isodow(t)) AS wrong_week_day,
    count(t) FILTER (time_of_day IS DISTINCT FROM true_time_of_day) AS wrong_time_of_day,
    count(t) FILTER (
        coalesce(b.year, 0) != year(t) OR coalesce(b.quarter, 0) != quarter(t)
        OR coalesce(b.month, 0) != month(t) OR coalesce(b.week, 0) != week(t)
        OR coalesce(b.hour, 0) != hour(t)) AS wrong_calendar,
    count(t) FILTER (abs(epoch_milli::HUGEINT - epoch_ms(t)) > 14 * 3600000) AS wrong_epoch
FROM {_PARSED_DATE_BLOCKS} GROUP BY ALL
"""

REPAIRED_EVENTS = f"""
SELECT * EXCLUDE (consumer_id, rating, epoch_milli, week_day, time_of_day, is_deletion,
        b, t, true_time_of_day, repaired)
    REPLACE (repaired AS event_date_block),
    repaired IS DISTINCT FROM b AS is_repaired
FROM (
    SELECT *, if(t IS NULL, b, struct_update(b,
        year := year(t)::INTEGER, quarter := quarter(t)::INTEGER, month := month(t)::INTEGER,
        week := week(t)::INTEGER, hour := hour(t)::INTEGER, week_day := isodow(t)::INTEGER,
        time_of_day := true_time_of_day)) AS repaired
    FROM {_PARSED_DATE_BLOCKS})
"""
