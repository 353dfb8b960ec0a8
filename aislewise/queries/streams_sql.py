"""DuckDB reference SQL that computes each streaming job's final output from the full event log."""

from aislewise.queries.features_sql import BUILD_USER_PROFILE_SQL
from aislewise.queries.shared_sql import (
    IS_COMPLETE,
    IS_INVALID_TYPE,
    PARSED,
    RAW_DATA,
    STANDARDIZED,
)

STREAM_CLEAN_EVENTS_SQL = f"""
SELECT *, (event_type = 'view')::INT AS is_view, (event_type = 'cart')::INT AS is_cart,
       (event_type = 'purchase')::INT AS is_purchase
FROM {STANDARDIZED} WHERE {IS_COMPLETE}
"""

STREAM_USER_PROFILE_SQL = BUILD_USER_PROFILE_SQL

STREAM_SESSION_STAGES_SQL = f"""
SELECT user_session, count(*) AS events, min(event_time) AS first_time, max(event_time) AS last_time,
       bool_or(event_type = 'view') AS has_view, bool_or(event_type = 'cart') AS has_cart,
       bool_or(event_type = 'purchase') AS has_purchase,
       CASE WHEN NOT has_view THEN 'no_view' WHEN has_cart AND has_purchase THEN 'cart_and_purchase'
            WHEN has_cart THEN 'cart_only' WHEN has_purchase THEN 'purchase_only' ELSE 'neither' END AS outcome
FROM {PARSED} WHERE user_session IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
GROUP BY user_session
"""

STREAM_CATEGORY_CONVERSION_SQL = f"""
WITH counts AS (
    SELECT split_part(coalesce(category_code, 'unknown'), '.', 1) AS category_level1,
           count(*) FILTER (event_type = 'view') AS v, count(*) FILTER (event_type = 'purchase') AS b
    FROM (SELECT DISTINCT * FROM {RAW_DATA}) GROUP BY ALL
)
SELECT category_level1, v AS cat_view_count, b AS cat_purchase_count,
       (b + 20 * (SELECT sum(b) / (sum(v) + 1e-6) FROM counts)) / (v + 20) AS cat_conversion_rate_smooth
FROM counts WHERE v > 0
"""

STREAM_DAILY_AUDIT_SQL = f"""
SELECT event_time::DATE AS event_day, count(*) AS events, count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows,
       count(*) FILTER ({IS_INVALID_TYPE}) AS invalid_types, count(*) FILTER (price < 0) AS negative_prices,
       count(*) FILTER (price = 0) AS zero_prices, count(*) FILTER (event_type = 'purchase') AS purchase_events,
       CASE WHEN event_day IS NULL OR invalid_types + negative_prices > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM {PARSED} GROUP BY event_day
"""
