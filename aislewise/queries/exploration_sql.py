"""DuckDB reference SQL for the funnel and segmentation queries."""

from aislewise.exploration.segments import ENGAGEMENT_COLUMNS
from aislewise.queries.features_sql import BUILD_USER_PROFILE_SQL
from aislewise.queries.shared_sql import (
    correlations_sql,
    unpivot_sql,
    quantile_edges_sql,
)

_BUYER_SHARE = "avg((purchased = 1)::INT) AS buyer_share"
_SHARES = (
    f"count(*) AS users, avg((total_carts > 0)::INT) AS cart_share, {_BUYER_SHARE}"
)
_LABELLED_BEHAVIOR = "(SELECT b.*, purchased FROM behavior_archive b JOIN profile_archive USING (user_id))"

SESSION_FUNNEL_SQL = """
SELECT count(*) AS sessions, count(*) FILTER (carted AND bought) AS cart_and_purchase,
       count(*) FILTER (carted AND NOT bought) AS cart_only, count(*) FILTER (bought AND NOT carted) AS purchase_only,
       count(*) FILTER (NOT carted AND NOT bought) AS neither, avg(bought::INT) AS conversion
FROM (SELECT bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
      FROM event_archive WHERE user_session IS NOT NULL GROUP BY user_session HAVING bool_or(event_type = 'view'))
"""

FUNNEL_FLOWS_SQL = f"""
SELECT *, sessions / nullif(sum(sessions) OVER (PARTITION BY source), 0) AS share_of_source
FROM (SELECT unnest(['View', 'View', 'View', 'Cart', 'Cart']) AS source,
             unnest(['Cart', 'Purchase', 'Exit without action', 'Purchase', 'Cart drop-off']) AS target,
             unnest([cart_and_purchase + cart_only, purchase_only, neither, cart_and_purchase, cart_only]) AS sessions
      FROM ({SESSION_FUNNEL_SQL}))
"""

CLASS_BALANCE_SQL = """
SELECT purchased, count(*) AS users, count(*) / sum(count(*)) OVER () AS share FROM profile_archive GROUP BY purchased
"""

CART_BY_PURCHASE_SQL = """
SELECT *, users / sum(users) OVER (PARTITION BY purchase_group) AS share_in_group,
       sum(users) OVER (PARTITION BY purchase_group) / sum(users) OVER () AS group_share
FROM (SELECT CASE WHEN purchased = 1 THEN 'Purchased' ELSE 'Not Purchased' END AS purchase_group,
             CASE WHEN total_carts > 0 THEN 'Has Cart' ELSE 'No Cart' END AS cart_group, count(*) AS users
      FROM profile_archive GROUP BY ALL)
"""

BOX_SUMMARY_BY_OUTCOME_SQL = f"""
WITH logs AS (
    SELECT measure, purchased, ln(1 + x) AS y
    FROM (SELECT 'total_views' AS measure, purchased, total_views::DOUBLE AS x FROM profile_archive
          UNION ALL SELECT 'avg_price', purchased, avg_price FROM profile_archive
          UNION ALL SELECT 'avg_session_len', purchased, avg_session_len FROM {_LABELLED_BEHAVIOR})
    WHERE x >= 0
), boxes AS (
    SELECT measure, purchased, quantile_cont(y, 0.25) AS q1, median(y) AS median, quantile_cont(y, 0.75) AS q3
    FROM logs GROUP BY ALL
)
SELECT measure, purchased, count(*) AS users, q1, median, q3, least(min(y) FILTER (NOT far), q1) AS whisker_low,
       greatest(max(y) FILTER (NOT far), q3) AS whisker_high, count(*) FILTER (far) AS outliers
FROM (SELECT *, y < q1 - 1.5 * (q3 - q1) - 1e-9 OR y > q3 + 1.5 * (q3 - q1) + 1e-9 AS far
      FROM logs JOIN boxes USING (measure, purchased))
GROUP BY measure, purchased, q1, median, q3
"""

CATEGORY_LETTER_VALUES_SQL = """
WITH depths AS (
    SELECT purchased, count(*) AS users, median(num_categories) AS median,
           list(num_categories::DOUBLE ORDER BY num_categories) AS xs,
           unnest(generate_series(1, greatest(1, floor(log2(count(*)))::INT - 3)))::INT AS depth
    FROM profile_archive GROUP BY purchased
), places AS (
    SELECT *, pow(0.5, depth + 1) AS tail_share, tail_share * (users - 1) AS place,
           floor(place)::BIGINT + 1 AS outer_rank, ceil(place)::BIGINT + 1 AS inner_rank, place - floor(place) AS part
    FROM depths
)
SELECT purchased, depth, users, tail_share, xs[outer_rank] + (xs[inner_rank] - xs[outer_rank]) * part AS lower_value,
       median, xs[-outer_rank] + (xs[-inner_rank] - xs[-outer_rank]) * part AS upper_value
FROM places
"""

RATES_BY_QUANTILE_BIN_SQL = f"""
WITH measures AS (
    SELECT column_name AS measure, x, total_carts, purchased
    FROM {unpivot_sql("profile_archive", ["total_views", "avg_price"])} JOIN profile_archive USING (user_id)
), cuts AS (
    SELECT measure, list(DISTINCT edge ORDER BY edge) AS edges
    FROM {quantile_edges_sql("measures", "measure", "generate_series(0, 25)", 25)} GROUP BY measure
), binned AS (
    SELECT *, greatest(len([edge FOR edge IN edges IF edge < x]), 1) AS slot,
           edges[slot] AS lower_edge, coalesce(edges[slot + 1], edges[slot]) AS upper_edge
    FROM measures JOIN cuts USING (measure)
)
SELECT measure, (row_number() OVER (PARTITION BY measure ORDER BY lower_edge) - 1)::INT AS bin_id,
       lower_edge, upper_edge, {_SHARES}
FROM binned GROUP BY measure, lower_edge, upper_edge
"""

RATES_BY_SESSION_LENGTH_SQL = f"""
SELECT CASE WHEN avg_session_len <= 1 THEN 0 WHEN avg_session_len <= 2 THEN 1 WHEN avg_session_len <= 4 THEN 2
            WHEN avg_session_len <= 6 THEN 3 ELSE 4 END AS bin_id,
       count(*) AS users, {_BUYER_SHARE}, median(avg_session_len) AS median_session_len
FROM {_LABELLED_BEHAVIOR} WHERE avg_session_len >= 0 AND isfinite(avg_session_len)
GROUP BY bin_id
"""


def _price_segments_sql(profile: str) -> str:
    return f"""
SELECT bin_id, ['Low', 'Mid', 'High', 'Very High'][bin_id + 1] AS segment, {_SHARES}
FROM (SELECT *, (avg_price > 20)::INT + (avg_price > 400)::INT + (avg_price > 2000)::INT AS bin_id FROM {profile})
WHERE avg_price >= 0
GROUP BY bin_id
"""


RATES_BY_PRICE_SEGMENT_SQL = _price_segments_sql("profile_archive")

PRICE_SEGMENTS_FROM_LOG_SQL = _price_segments_sql(f"({BUILD_USER_PROFILE_SQL})")

RATES_BY_CATEGORY_COUNT_SQL = f"""
SELECT num_categories, {_SHARES}, count(*) >= 500 AS is_supported FROM profile_archive GROUP BY num_categories
"""

RATES_BY_HOUR_SQL = f"""
SELECT round_even(avg_hour, 0)::INT AS hour_bin, count(*) AS users, {_BUYER_SHARE}
FROM profile_archive WHERE round_even(avg_hour, 0) BETWEEN 0 AND 23
GROUP BY hour_bin
"""

RATES_BY_DURATION_QUARTILE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY active_duration, user_id) AS r, count(*) OVER () AS n
    FROM {_LABELLED_BEHAVIOR} WHERE active_duration >= 0 AND isfinite(active_duration)
)
SELECT quartile, ['Shortest', 'Shorter', 'Longer', 'Longest'][quartile + 1] AS duration_level, count(*) AS users,
       {_BUYER_SHARE}, median(active_duration) AS median_active_duration
FROM (SELECT *, CASE WHEN r = 1 THEN 0 ELSE ceil(4 * (r - 1) / (n - 1))::INT - 1 END AS quartile FROM ranked)
GROUP BY quartile
"""

ENGAGEMENT_CORRELATIONS_SQL = f"""
SELECT *
FROM (SELECT column_a, unnest({list(ENGAGEMENT_COLUMNS)}) AS column_b
      FROM (SELECT unnest({list(ENGAGEMENT_COLUMNS)}) AS column_a))
LEFT JOIN {correlations_sql("profile_archive", ENGAGEMENT_COLUMNS)} USING (column_a, column_b)
"""
