"""DuckDB reference SQL for the user and category feature queries."""

from aislewise.preparation.feature_sets import (
    BASELINE_FEATURES,
    BEHAVIOR_LEAKAGE_COLUMNS,
)
from aislewise.queries.shared_sql import (
    ARCHIVE,
    IS_COMPLETE,
    NEW_EVENTS,
    PARSED,
    PARSED_TIME,
    RAW,
    RAW_DATA,
)
from aislewise.schemas import BEHAVIOR_SCHEMA


def _user_profile_sql(events: str) -> str:
    return f"""
SELECT user_id,
       count(*) FILTER (event_type = 'view') AS total_views,
       count(*) FILTER (event_type = 'cart') AS total_carts,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       avg(price) AS avg_price, max(price) AS max_price,
       (total_purchases > 0)::INT AS purchased,
       total_views + total_carts + total_purchases AS total_events,
       total_carts / (total_views + 1) AS cart_rate, total_purchases / (total_views + 1) AS purchase_rate,
       coalesce(avg(hour(event_time)), 0) AS avg_hour, coalesce(stddev_samp(hour(event_time)), 0) AS hour_std,
       count(DISTINCT dayofweek(event_time)) AS active_days,
       count(DISTINCT category_id) AS num_categories, count(DISTINCT product_id) AS num_products,
       coalesce(stddev_samp(price), 0) AS price_std, min(price) AS min_price,
       (total_carts > 0)::INT AS has_carted, (total_views > 10)::INT AS high_activity,
       (num_categories > 1)::INT AS multi_category
FROM {events} WHERE {IS_COMPLETE}
GROUP BY user_id
"""


BUILD_USER_PROFILE_SQL = _user_profile_sql(PARSED)

PRE_PURCHASE_PROFILE_SQL = f"""
WITH timed AS (
    SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id) AS first_purchase_time
    FROM {PARSED} WHERE {IS_COMPLETE} AND event_time IS NOT NULL
), earlier AS (
    FROM timed WHERE first_purchase_time IS NULL OR event_time < first_purchase_time
)
SELECT user_id, (first_purchase_time IS NOT NULL)::INT AS purchased, first_purchase_time,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in BASELINE_FEATURES)}
FROM (SELECT DISTINCT user_id, first_purchase_time FROM timed) LEFT JOIN ({_user_profile_sql("earlier")}) USING (user_id)
"""

UPSERT_USER_PROFILE_SQL = f"""
WITH everything AS (SELECT * REPLACE ({PARSED_TIME} AS event_time) FROM (FROM {RAW_DATA} UNION ALL FROM {NEW_EVENTS}))
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM {RAW} WHERE {IS_COMPLETE}) THEN 'inserted'
               WHEN user_id IN (SELECT user_id FROM {NEW_EVENTS} WHERE {IS_COMPLETE}) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM ({_user_profile_sql("everything")})
"""

_ALL_EVENTS = f"""(
SELECT * REPLACE (coalesce(category_level1, 'unknown') AS category_level1,
                  coalesce(category_level2, 'unknown') AS category_level2,
                  coalesce(user_session, 'unknown_session') AS user_session), epoch_us(event_time) AS micros
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM {ARCHIVE})
)"""
_EVENTS = f"(FROM {_ALL_EVENTS} WHERE user_id IS NOT NULL)"

USER_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, count(event_time) AS total_events, count(DISTINCT product_id) AS num_products,
       count(DISTINCT category_id) AS num_categories, count(DISTINCT user_session) AS num_sessions,
       coalesce((max(micros) - min(micros)) / 1e6, 0) AS active_duration
FROM {_EVENTS} GROUP BY user_id
"""

USER_GAP_STATS_SQL = f"""
SELECT user_id, coalesce(avg(gap), 0) AS mean_delta_time, coalesce(min(gap), 0) AS min_delta_time,
       coalesce(max(gap), 0) AS max_delta_time, coalesce(stddev_samp(gap), 0) AS std_delta_time,
       coalesce(median(gap), 0) AS median_delta_time
FROM (SELECT user_id, (micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros)) / 1e6 AS gap FROM {_EVENTS})
GROUP BY user_id
"""

USER_FUNNEL_RATIOS_SQL = f"""
SELECT user_id,
       count(product_id) FILTER (event_type = 'view') AS "view",
       count(product_id) FILTER (event_type = 'cart') AS cart,
       count(product_id) FILTER (event_type = 'purchase') AS purchase,
       count(product_id) FILTER (event_type = 'remove_from_cart') AS remove_from_cart,
       cart / ("view" + 1e-6) AS view_to_cart_rate, purchase / (cart + 1e-6) AS cart_to_purchase_rate,
       remove_from_cart / ("view" + 1e-6) AS remove_to_view_rate,
       purchase / (count(event_time) + 1e-6) AS purchase_per_event
FROM {_EVENTS} GROUP BY user_id
"""

USER_SESSION_STATS_SQL = f"""
SELECT user_id, avg(n) AS avg_session_len, max(n) AS max_session_len, coalesce(stddev_samp(n), 0) AS std_session_len,
       median(n) AS median_session_len
FROM (SELECT user_id, count(*) AS n FROM {_EVENTS} GROUP BY user_id, user_session)
GROUP BY user_id
"""

USER_PURCHASE_TIMING_SQL = f"""
SELECT user_id, coalesce(wait, 0) AS time_to_first_purchase, coalesce(wait < 1800, false)::INT AS fast_purchase
FROM (SELECT user_id, (min(micros) FILTER (event_type = 'purchase') - min(micros)) / 1e6 AS wait
      FROM {_EVENTS} GROUP BY user_id)
"""

USER_CATEGORY_MIX_SQL = f"""
WITH level1 AS (
    SELECT user_id, category_level1, count(*) AS n, n / sum(n) OVER (PARTITION BY user_id) AS p
    FROM {_EVENTS} GROUP BY user_id, category_level1
), level2 AS (
    SELECT user_id, count(*) AS n FROM {_EVENTS} GROUP BY user_id, category_level2
)
FROM (SELECT user_id, first(category_level1 ORDER BY n DESC, category_level1) AS top_category,
             sum(-p * ln(p + 1e-9)) AS entropy,
             coalesce(sum(p) FILTER (category_level1 = 'unknown'), 0) AS unknown_category_ratio
      FROM level1 GROUP BY user_id)
JOIN (SELECT user_id, avg(n) AS avg_l2_category_count, max(n) AS max_l2_category_count FROM level2 GROUP BY user_id)
USING (user_id)
"""

USER_REPEAT_VIEWS_SQL = f"""
SELECT user_id, coalesce(avg(n), 0) AS avg_repeat_view, coalesce(max(n), 0) AS max_repeat_view,
       coalesce(median(n), 0) AS median_repeat_view
FROM (SELECT user_id, nullif(count(product_id) FILTER (event_type = 'view'), 0) AS n
      FROM {_EVENTS} GROUP BY user_id, product_id)
GROUP BY user_id
"""

USER_PRICE_STATS_SQL = f"""
SELECT user_id, coalesce(avg(price), 0) AS avg_price, coalesce(max(price), 0) AS max_price,
       coalesce(min(price), 0) AS min_price, coalesce(stddev_samp(price), 0) AS std_price,
       coalesce(median(price), 0) AS median_price, count(*) FILTER (price = 0) / count(*) AS zero_price_ratio
FROM {_EVENTS} GROUP BY user_id
"""

CATEGORY_CONVERSION_SQL = f"""
WITH counts AS (
    SELECT category_level1, count(*) FILTER (event_type = 'view') AS v, count(*) FILTER (event_type = 'purchase') AS b
    FROM {_ALL_EVENTS} GROUP BY category_level1
), rates AS (
    SELECT *, (b + 20 * (SELECT sum(b) / (sum(v) + 1e-6) FROM counts)) / (v + 20) AS smooth FROM counts WHERE v > 0
)
SELECT category_level1, v AS cat_view_count, b AS cat_purchase_count, b / (v + 1e-6) AS cat_conversion_rate,
       smooth AS cat_conversion_rate_smooth,
       (smooth >= (SELECT quantile_cont(smooth, 0.75) FROM rates))::INT AS is_high_conversion_category
FROM rates
"""

USER_CATEGORY_EXPOSURE_SQL = f"""
WITH conversion AS ({CATEGORY_CONVERSION_SQL}), viewed AS (
    SELECT user_id,
           coalesce(avg(cat_conversion_rate_smooth), 0) AS user_avg_category_conversion,
           coalesce(max(cat_conversion_rate_smooth), 0) AS user_max_category_conversion,
           coalesce(min(cat_conversion_rate_smooth), 0) AS user_min_category_conversion,
           coalesce(stddev_samp(cat_conversion_rate_smooth), 0) AS user_std_category_conversion,
           coalesce(avg(cat_view_count), 0) AS user_avg_category_view_volume,
           coalesce(avg(is_high_conversion_category), 0) AS high_conversion_category_ratio
    FROM {_EVENTS} e
    LEFT JOIN conversion c ON c.category_level1 = CASE WHEN e.event_type = 'view' THEN e.category_level1 END
    GROUP BY user_id
)
SELECT viewed.*, coalesce(cat_conversion_rate_smooth, 0) AS top_category_conversion
FROM viewed JOIN ({USER_CATEGORY_MIX_SQL}) USING (user_id) LEFT JOIN conversion ON category_level1 = top_category
"""

BUILD_USER_BEHAVIOR_SQL = f"""
SELECT {", ".join(f'"{name}"' for name in BEHAVIOR_SCHEMA)}
FROM ({USER_ACTIVITY_SPAN_SQL})
JOIN ({USER_GAP_STATS_SQL}) USING (user_id)
JOIN ({USER_FUNNEL_RATIOS_SQL}) USING (user_id)
JOIN ({USER_SESSION_STATS_SQL}) USING (user_id)
JOIN ({USER_PURCHASE_TIMING_SQL}) USING (user_id)
JOIN ({USER_CATEGORY_MIX_SQL}) USING (user_id)
JOIN ({USER_REPEAT_VIEWS_SQL}) USING (user_id)
JOIN ({USER_PRICE_STATS_SQL}) USING (user_id)
JOIN ({USER_CATEGORY_EXPOSURE_SQL}) USING (user_id)
"""

_PRE_PURCHASE_DEFAULTS = {
    name: "'unknown'" if data_type == "string" else "0"
    for name, data_type in BEHAVIOR_SCHEMA.items()
    if name not in ("user_id", *BEHAVIOR_LEAKAGE_COLUMNS)
}

PRE_PURCHASE_BEHAVIOR_SQL = f"""
WITH timed AS (
    SELECT *, min(event_time) FILTER (event_type = 'purchase' AND user_id IS NOT NULL)
              OVER (PARTITION BY user_id) AS cut
    FROM {ARCHIVE} WHERE event_time IS NOT NULL
), earlier AS (
    SELECT * EXCLUDE (cut) FROM timed WHERE cut IS NULL OR event_time < cut
)
SELECT user_id, (cut IS NOT NULL)::INT AS purchased, cut AS first_purchase_time,
       {", ".join(f'coalesce("{name}", {default}) AS "{name}"' for name, default in _PRE_PURCHASE_DEFAULTS.items())}
FROM (SELECT DISTINCT user_id, cut FROM timed WHERE user_id IS NOT NULL)
LEFT JOIN ({BUILD_USER_BEHAVIOR_SQL.replace("event_archive", "earlier")}) USING (user_id)
"""
