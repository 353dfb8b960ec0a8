"""DuckDB reference SQL for the data preparation queries."""

from aislewise.preparation.feature_sets import CAPPED_FEATURES, EVENT_STAGE_FEATURES
from aislewise.queries.shared_sql import MODELLING_USERS, SPLIT_PROFILE, unpivot_sql
from aislewise.schemas import BEHAVIOR_SCHEMA, PROFILE_SCHEMA

TRAINING_USERS = f"(FROM {MODELLING_USERS} WHERE split = 'train')"

PREPARE_TRAIN_TEST_SQL = f"""
SELECT user_id, split, purchased, total_views, total_carts, total_events, active_days, num_categories, num_products,
       avg_price, max_price, min_price, price_std, least(greatest(cart_rate, 0), 1) AS cart_rate, avg_hour, hour_std,
       has_carted, high_activity, multi_category
FROM {SPLIT_PROFILE}
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS users, 40 AS features, avg(purchased) AS buyer_share FROM {SPLIT_PROFILE} GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
SELECT *, train_users / sum(train_users) OVER () AS train_share,
       CASE WHEN purchased = 1 THEN (sum(train_users) OVER () - train_users) / greatest(train_users, 1) ELSE 1 END
           AS ratio_weight,
       sum(train_users) OVER () / (2 * train_users) AS balanced_weight
FROM (SELECT purchased, count(*) FILTER (split = 'train') AS train_users, count(*) FILTER (split = 'test') AS test_users
      FROM {SPLIT_PROFILE} GROUP BY purchased)
"""

_SUFFIXED_COLUMNS = ", ".join(
    f"b.{name} AS {name}_event" if name in PROFILE_SCHEMA else f"b.{name}"
    for name in list(BEHAVIOR_SCHEMA)[1:]
)

JOIN_USER_TABLES_SQL = f"SELECT p.*, {_SUFFIXED_COLUMNS} FROM profile_archive p LEFT JOIN behavior_archive b USING (user_id)"

MERGE_MODEL_TABLE_SQL = f"SELECT * EXCLUDE (split) FROM {MODELLING_USERS}"

PRICE_CAP_BOUNDS_SQL = f"""
SELECT column_name AS feature, quantile_cont(x, 0.01) AS lower_bound, quantile_cont(x, 0.99) AS upper_bound
FROM {unpivot_sql(TRAINING_USERS, CAPPED_FEATURES)} WHERE x IS NOT NULL
GROUP BY feature
"""

CAP_PRICE_FEATURES_SQL = f"""
SELECT user_id, split, {", ".join(f"max(capped) FILTER (column_name = '{name}') AS {name}" for name in CAPPED_FEATURES)}
FROM (SELECT *, CASE WHEN x < lower_bound THEN lower_bound WHEN x > upper_bound THEN upper_bound ELSE x END AS capped
      FROM {unpivot_sql(MODELLING_USERS, CAPPED_FEATURES)} LEFT JOIN ({PRICE_CAP_BOUNDS_SQL}) ON feature = column_name)
JOIN {SPLIT_PROFILE} USING (user_id)
GROUP BY user_id, split
"""

FEATURE_SCALING_FIGURES_SQL = f"""
SELECT column_name AS feature, fill_value, avg(coalesce(x, fill_value)) AS mean,
       CASE WHEN count(DISTINCT x) > 1 THEN stddev_pop(coalesce(x, fill_value)) ELSE 1 END AS deviation
FROM (SELECT *, coalesce(median(x) OVER (PARTITION BY column_name), 0) AS fill_value
      FROM (SELECT unnest({list(EVENT_STAGE_FEATURES)}) AS column_name)
      LEFT JOIN {unpivot_sql(TRAINING_USERS, EVENT_STAGE_FEATURES)} USING (column_name))
GROUP BY feature, fill_value
"""

STANDARDIZED_FEATURE_MATRIX_SQL = f"""
SELECT user_id, split, purchased,
       {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in EVENT_STAGE_FEATURES)}
FROM (SELECT user_id, feature, (coalesce(x, fill_value) - mean) / deviation AS z
      FROM {unpivot_sql(MODELLING_USERS, EVENT_STAGE_FEATURES)}
      JOIN ({FEATURE_SCALING_FIGURES_SQL}) ON feature = column_name)
JOIN {SPLIT_PROFILE} USING (user_id)
GROUP BY user_id, split, purchased
"""

ENCODE_TOP_CATEGORY_SQL = f"""
WITH filled AS (
    SELECT user_id, split, coalesce(top_category, 'unknown') AS top_category FROM {MODELLING_USERS}
), vocabulary AS (
    SELECT top_category, row_number() OVER (ORDER BY top_category) - 1 AS by_text,
           row_number() OVER (ORDER BY min(user_id)) AS by_user
    FROM filled WHERE split = 'train' GROUP BY top_category
)
SELECT * EXCLUDE (size), [(place = ordinal_code)::INT FOR place IN range(size)] AS one_hot
FROM (SELECT user_id, split, top_category, coalesce(by_text, -1)::INT AS ordinal_code,
             coalesce(by_user, 0)::INT AS vocabulary_code, (SELECT count(*) FROM vocabulary) AS size
      FROM filled LEFT JOIN vocabulary USING (top_category))
"""
