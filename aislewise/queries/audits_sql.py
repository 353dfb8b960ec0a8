"""DuckDB reference SQL for the audit queries."""

from aislewise.queries.shared_sql import (
    ARCHIVE,
    BEHAVIOR_MEASURES,
    IS_INVALID_TYPE,
    PARSED_TIME,
    PROFILE_MEASURES,
    RAW,
    correlations_sql,
    unpivot_sql,
)
from aislewise.schemas import BEHAVIOR_SCHEMA, CLEAN_EVENT_COLUMNS, EVENT_COLUMNS

AUDIT_EVENT_TABLE_SQL = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id NULLS LAST, event_time NULLS LAST) AS place FROM {ARCHIVE}
)
SELECT count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
       events / nullif(users, 0) AS events_per_user, events / nullif(sessions, 0) AS events_per_session,
       count(*) FILTER (event_time IS NULL) AS null_times, count(*) FILTER ({IS_INVALID_TYPE}) AS invalid_types,
       count(*) FILTER (price < 0) AS negative_prices, count(*) FILTER (price = 0) AS zero_prices,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM ranked)) AS duplicate_rows,
       count(*) - count(DISTINCT (user_id, event_time, event_type, product_id, user_session)) AS duplicate_keys,
       count(*) FILTER (event_type = 'purchase') AS purchase_events,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       count(*) FILTER (place < place_before) AS order_breaks,
       CASE WHEN null_times + invalid_types + negative_prices + order_breaks = 0 THEN 'PASS' ELSE 'WARN' END AS verdict
FROM (SELECT *, lag(place) OVER (ORDER BY row_no) AS place_before FROM ranked)
"""

AUDIT_EVENT_NULLS_SQL = f"""
SELECT column_name, missing, missing / nullif(total, 0) AS missing_share,
       row_number() OVER (ORDER BY missing DESC, column_name)::INT AS position
FROM (SELECT count(*) AS total, unnest({list(EVENT_COLUMNS)}) AS column_name,
             unnest([{", ".join(f"count(*) - count({name})" for name in EVENT_COLUMNS)}]) AS missing
      FROM {RAW})
"""

AUDIT_EVENT_TIMES_SQL = f"""
SELECT count(*) AS events, count(*) - count(event_time) AS null_before, count(*) - count(parsed) AS null_after,
       min(parsed) AS earliest, max(parsed) AS latest, CASE WHEN null_after = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM (SELECT event_time, {PARSED_TIME} AS parsed FROM raw_events)
"""

AUDIT_EVENT_TYPES_SQL = f"""
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share, {IS_INVALID_TYPE} AS is_invalid
FROM raw_events GROUP BY event_type
"""

AUDIT_EVENT_PRICES_SQL = f"""
SELECT count(price) AS prices, avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
       quantile_cont(price, 0.25) AS q1_price, median(price) AS median_price, quantile_cont(price, 0.75) AS q3_price,
       max(price) AS max_price, count(*) FILTER (price < 0) AS negative_prices,
       count(*) FILTER (price = 0) AS zero_prices, CASE WHEN negative_prices > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM {RAW}
"""

AUDIT_CATEGORIES_BRANDS_SQL = """
SELECT count(*) - count(category_code) AS null_codes, count(DISTINCT category_code) AS distinct_codes,
       avg(contains(category_code, '.')::INT) AS dotted_share,
       count(*) FILTER (lower(category_code) = 'unknown') AS unknown_codes,
       count(DISTINCT category_level1) AS distinct_level1, count(DISTINCT category_level2) AS distinct_level2,
       count(DISTINCT category_level3) AS distinct_level3,
       count(*) - count(brand) AS null_brands, count(DISTINCT brand) AS distinct_brands
FROM event_archive
"""

CATEGORY_BRAND_EXAMPLES_SQL = """
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY row_no)::INT AS position, example
FROM (UNPIVOT event_archive ON category_code, brand INTO NAME column_name VALUE example)
QUALIFY position <= 10
"""

AUDIT_BUSIEST_USER_ORDER_SQL = """
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS position, count(*) AS events,
       count(*) FILTER (event_time < time_before) AS backward_steps, count(*) - count(event_time) AS null_times,
       backward_steps = 0 AND null_times = 0 AS is_time_sorted
FROM (SELECT *, lag(event_time IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY row_no) AS time_before
      FROM event_archive WHERE user_id IS NOT NULL)
GROUP BY user_id
QUALIFY position <= 10
"""

DESCRIBE_USER_COLUMNS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM (SELECT unnest({columns}) AS column_name) LEFT JOIN {unpivot_sql(table, columns)} USING (column_name)
GROUP BY column_name
"""
    for table, columns in (
        ("profile_archive", PROFILE_MEASURES),
        ("behavior_archive", BEHAVIOR_MEASURES),
    )
)

AUDIT_USER_OUTLIERS_SQL = f"""
WITH measures AS {unpivot_sql("profile_archive", PROFILE_MEASURES)}, fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM measures GROUP BY column_name
)
SELECT column_name, q1, q3, lower_fence, upper_fence, count(*) AS outliers
FROM measures JOIN fences USING (column_name)
WHERE x < lower_fence OR x > upper_fence
GROUP BY ALL
"""

CORRELATED_COLUMN_PAIRS_SQL = f"""
SELECT * FROM {correlations_sql("profile_archive", PROFILE_MEASURES)} WHERE column_a <> column_b AND abs(correlation) > 0.9
"""

AUDIT_LABEL_LEAKAGE_SQL = f"""
SELECT column_name, correlation, CASE WHEN abs(correlation) > 0.7 THEN 'likely_leak' ELSE 'caution' END AS status
FROM (SELECT unnest(['total_purchases', 'purchase_rate']) AS column_name)
LEFT JOIN {correlations_sql("profile_archive", ["total_purchases", "purchase_rate", "purchased"])}
       ON column_a = column_name AND column_b = 'purchased'
"""

AUDIT_USER_TABLE_SQL = f"""
SELECT count(*) AS users, count(*) - count(DISTINCT user_id) AS duplicate_users,
       {" + ".join(f"count(*) - count({name})" for name in ["user_id", *PROFILE_MEASURES])} AS null_cells,
       count(*) FILTER (purchased = 1) AS buyers, buyers / nullif(users, 0) AS buyer_share,
       CASE WHEN buyer_share < 0.05 THEN 'severe' WHEN buyer_share < 0.2 THEN 'mild' ELSE 'fine' END AS imbalance,
       (SELECT count(*) FROM ({AUDIT_USER_OUTLIERS_SQL})) AS outlier_columns,
       (SELECT count(*) FROM ({CORRELATED_COLUMN_PAIRS_SQL})) AS correlated_pairs,
       (SELECT count(*) FROM ({AUDIT_LABEL_LEAKAGE_SQL}) WHERE status = 'likely_leak') AS likely_leaks,
       max(cart_rate) AS max_cart_rate, max(purchase_rate) AS max_purchase_rate, max_cart_rate > 1 AS cart_rate_warning,
       count(*) FILTER (purchased = 1 AND has_carted = 0) AS buyers_without_cart
FROM profile_archive
"""

CART_COUNT_DISTRIBUTION_SQL = """
SELECT *, buyers / nullif(sum(buyers) OVER (), 0) AS share_of_buyers,
       sum(users) OVER (PARTITION BY cart_group)::BIGINT AS group_users,
       sum(buyers) OVER (PARTITION BY cart_group)::BIGINT AS group_buyers
FROM (SELECT total_carts, CASE total_carts WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'more' END AS cart_group,
             count(*) AS users, count(*) FILTER (purchased = 1) AS buyers
      FROM profile_archive GROUP BY total_carts)
"""

SHARED_USER_KEYS_SQL = (
    "SELECT user_id FROM profile_archive INTERSECT SELECT user_id FROM behavior_archive"
)

UNMATCHED_USER_KEYS_SQL = """
SELECT *, row_number() OVER (PARTITION BY side ORDER BY user_id::VARCHAR) <= 10 AS is_example
FROM (SELECT user_id, 'only_profile' AS side FROM profile_archive ANTI JOIN behavior_archive USING (user_id)
      UNION
      SELECT user_id, 'only_behavior' FROM behavior_archive ANTI JOIN profile_archive USING (user_id))
"""

AUDIT_MERGE_READINESS_SQL = f"""
SELECT p.total AS profile_rows, b.total AS behavior_rows,
       p.total - p.keyed AS profile_null_keys, b.total - b.keyed AS behavior_null_keys,
       p.keyed - p.users AS profile_duplicate_keys, b.keyed - b.users AS behavior_duplicate_keys,
       shared_users, p.users - shared_users AS only_profile, b.users - shared_users AS only_behavior,
       shared_users / nullif(p.users, 0) AS profile_coverage, shared_users / nullif(b.users, 0) AS behavior_coverage,
       merged_rows,
       CASE WHEN profile_duplicate_keys + behavior_duplicate_keys + only_profile + only_behavior = 0
                 AND merged_rows = profile_rows THEN 'PASS' ELSE 'WARN' END AS verdict
FROM (SELECT
    (SELECT {{total: count(*), keyed: count(user_id), users: count(DISTINCT user_id)}} FROM profile_archive) AS p,
    (SELECT {{total: count(*), keyed: count(user_id), users: count(DISTINCT user_id)}} FROM behavior_archive) AS b,
    (SELECT count(user_id) FROM ({SHARED_USER_KEYS_SQL})) AS shared_users,
    (SELECT count(*) FROM profile_archive LEFT JOIN behavior_archive USING (user_id)) AS merged_rows)
"""

AUDIT_JOIN_FANOUT_SQL = """
SELECT count(*) AS left_rows, (SELECT count(*) FROM event_archive) AS right_rows,
       (SELECT count(*) - count(user_id) FROM event_archive) AS right_null_keys,
       (SELECT count(user_id) - count(DISTINCT user_id) FROM event_archive) AS right_duplicate_keys,
       count(*) FILTER (matches > 0) AS shared_users, coalesce(sum(merged), 0)::BIGINT AS merged_rows,
       coalesce(max(matches), 0) AS largest_fanout,
       CASE WHEN merged_rows = left_rows THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS merged, count(row_no) AS matches
      FROM profile_archive LEFT JOIN event_archive USING (user_id) GROUP BY user_id)
"""

_ADDED_COLUMNS = {
    "behavior_archive": [name for name in BEHAVIOR_SCHEMA if name != "user_id"],
    "event_archive": [
        "row_no",
        *(name for name in CLEAN_EVENT_COLUMNS if name != "user_id"),
    ],
}

AUDIT_JOIN_NULLS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS right_table, *, row_number() OVER (ORDER BY missing_share DESC, column_name)::INT AS position
FROM (SELECT unnest({columns}) AS column_name,
             unnest([{", ".join(f"avg((r.{name} IS NULL)::INT)" for name in columns)}]) AS missing_share
      FROM profile_archive LEFT JOIN {ARCHIVE if table == "event_archive" else table} r USING (user_id))
""" for table, columns in _ADDED_COLUMNS.items())
