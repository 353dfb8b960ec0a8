"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

from aislewise.preparation.feature_sets import WIDE_FEATURES
from aislewise.schemas import BEHAVIOR_SCHEMA, PROFILE_SCHEMA

PROFILE_MEASURES = [name for name in PROFILE_SCHEMA if name != "user_id"]
BEHAVIOR_MEASURES = [
    name for name in BEHAVIOR_SCHEMA if name not in ("user_id", "top_category")
]

PARSED_TIME = r"""
CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC') AND event_time NOT LIKE '0000%'
     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END
"""
PRICE = "CASE WHEN NOT isnan(price) THEN price END"
IS_COMPLETE = "event_type IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL"
IS_INVALID_TYPE = "coalesce(event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'), false)"

RAW = f"(SELECT * REPLACE ({PRICE} AS price) FROM raw_events)"
RAW_DATA = f"(SELECT * EXCLUDE (event_seq) FROM {RAW})"
NEW_EVENTS = (
    f"(SELECT * REPLACE ({PRICE} AS price) FROM late_events EXCEPT FROM {RAW_DATA})"
)
PARSED = f"(SELECT * REPLACE ({PARSED_TIME} AS event_time) FROM {RAW})"
ARCHIVE = f"""(
SELECT * REPLACE ({PRICE} AS price, make_timestamp(epoch_us(event_time)) AS event_time) FROM event_archive
)"""

STANDARDIZED = f"""(
SELECT *,
       coalesce(string_split(category_code, '.')[1], 'unknown') AS category_level1,
       coalesce(string_split(category_code, '.')[2], 'unknown') AS category_level2,
       coalesce(string_split(category_code, '.')[3], 'unknown') AS category_level3
FROM (SELECT * REPLACE (coalesce(category_id, 0) AS category_id, coalesce(category_code, 'unknown') AS category_code,
                        coalesce(brand, 'unknown') AS brand)
      FROM {PARSED})
)"""

SPLIT_PROFILE = """(
SELECT *, CASE WHEN row_number() OVER (PARTITION BY purchased ORDER BY md5('42:' || user_id))
                    <= round(count(*) OVER (PARTITION BY purchased) / 5)
               THEN 'test' ELSE 'train' END AS split
FROM profile_archive
)"""

MODELLING_USERS = f"""(
SELECT user_id, split, purchased,
       {", ".join(f"{'p' if name in PROFILE_SCHEMA else 'b'}.{name}" for name in WIDE_FEATURES)}, top_category
FROM {SPLIT_PROFILE} p LEFT JOIN behavior_archive b USING (user_id)
)"""


def unpivot_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots `columns` into `(user_id, column_name, x)` rows."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f'"{name}"::DOUBLE' for name in columns)
    return f"(SELECT user_id, unnest([{names}]) AS column_name, unnest([{values}]) AS x FROM {table})"


def correlations_sql(table: str, columns: Sequence[str]) -> str:
    """Build a `(column_a, column_b, correlation)` subquery for every ordered pair, using pairwise-complete rows."""
    return f"""(
SELECT a.column_name AS column_a, b.column_name AS column_b,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM {unpivot_sql(table, columns)} a JOIN {unpivot_sql(table, columns)} b USING (user_id)
GROUP BY ALL
)"""


def quantile_edges_sql(table: str, group_by: str, steps: str, num_bins: int) -> str:
    """Build a `(group_by, k, edge)` subquery where `edge` is the k / `num_bins` quantile of `x` in `table`.

    The quantile's rank is computed with integer arithmetic.
    """
    return f"""(
SELECT {group_by}, k, xs[whole + 1] + (coalesce(xs[whole + 2], xs[whole + 1]) - xs[whole + 1]) * (part / {num_bins}) AS edge
FROM (SELECT *, k * (len(xs) - 1) // {num_bins} AS whole, k * (len(xs) - 1) % {num_bins} AS part
      FROM (SELECT {group_by}, list(x ORDER BY x) AS xs, unnest({steps}) AS k FROM {table} GROUP BY {group_by}))
)"""
