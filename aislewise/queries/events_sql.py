"""DuckDB reference SQL for the event queries."""

from aislewise.queries.shared_sql import (
    ARCHIVE,
    NEW_EVENTS,
    PARSED_TIME,
    RAW_DATA,
    STANDARDIZED,
)
from aislewise.schemas import CATEGORY_LEVELS, EVENT_COLUMNS

_CATEGORY_COLUMNS = ("category_code", *CATEGORY_LEVELS)
_IDS = ("product_id", "category_id", "user_id")
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(EVENT_COLUMNS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END, '') AS {name}"""
    for name in EVENT_COLUMNS
)
_VALID_IDS = " AND ".join(
    rf"({name} IS NULL OR regexp_full_match({name}, '[+-]?\d+') AND try_cast({name} AS BIGINT) IS NOT NULL)"
    for name in _IDS
)

INGEST_EVENT_CSV_SQL = rf"""
WITH fields AS (
    SELECT file_name, line_text, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line_text, '^{_RECORD_PATTERN}$', {list(EVENT_COLUMNS)}) AS f FROM export_lines)
    WHERE regexp_matches(line_text, '\S') AND line_text <> '{",".join(EVENT_COLUMNS)}'
), checked AS (
    SELECT *, regexp_full_match(line_text, '{_RECORD_PATTERN}') AND {_VALID_IDS}
              AND (event_time IS NULL OR {PARSED_TIME} IS NOT NULL)
              AND (price IS NULL OR regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                    AND coalesce(isfinite(try_cast(price AS DOUBLE)), false)) AS good
    FROM fields
)
SELECT file_name, {PARSED_TIME} AS event_time, event_type, try_cast(product_id AS BIGINT) AS product_id,
       try_cast(category_id AS BIGINT) AS category_id, category_code, brand, try_cast(price AS DOUBLE) AS price,
       try_cast(user_id AS BIGINT) AS user_id, user_session
FROM checked WHERE good
UNION ALL BY NAME
SELECT file_name, line_text AS bad_line FROM checked WHERE NOT good
"""

_COLLAPSED_CATEGORIES = ", ".join(
    f"CASE WHEN count(*) OVER (PARTITION BY {name}) < count(*) OVER () // 10000 THEN 'other' ELSE {name} END AS {name}"
    for name in _CATEGORY_COLUMNS
)

CLEAN_EVENT_LOG_SQL = f"""
SELECT event_seq, row_number() OVER (ORDER BY user_id NULLS LAST, event_time NULLS LAST, event_seq) AS row_no,
       * EXCLUDE (event_seq) REPLACE ({_COLLAPSED_CATEGORIES})
FROM {STANDARDIZED}
"""

RARE_CATEGORY_VALUES_SQL = f"""
SELECT column_name, category_value, count(*) AS events,
       count(*) < (SELECT count(*) // 10000 FROM raw_events) AS is_rare
FROM (UNPIVOT {STANDARDIZED} ON {", ".join(_CATEGORY_COLUMNS)} INTO NAME column_name VALUE category_value)
GROUP BY column_name, category_value
"""

DEDUP_EVENTS_SQL = f"SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies FROM {ARCHIVE} GROUP BY ALL"

EVENT_GAPS_SQL = f"""
SELECT row_no, user_id, event_time,
       lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, row_no) AS prev_time,
       (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 AS delta_time
FROM ({DEDUP_EVENTS_SQL})
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

MERGE_LATE_EVENTS_SQL = f"""
SELECT DISTINCT *, 'stored' AS origin FROM {RAW_DATA}
UNION ALL
SELECT *, 'late' FROM {NEW_EVENTS}
"""
