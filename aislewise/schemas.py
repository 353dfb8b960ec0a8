"""Column names, schemas and placeholder values for the event and user tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from aislewise.errors import MissingColumnsError

USER = "user_id"
LABEL = "purchased"

EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# Placeholders for missing strings, missing session IDs and rare categorical values.
UNKNOWN = "unknown"
UNKNOWN_SESSION = "unknown_session"
OTHER = "other"

# Ordering columns: an event's arrival sequence number and its row number in a stored table.
ARRIVAL_POSITION = "event_seq"
STORED_POSITION = "row_no"

EVENT_SCHEMA = {
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
EVENT_COLUMNS = tuple(EVENT_SCHEMA)
CATEGORY_LEVELS = ("category_level1", "category_level2", "category_level3")
CLEAN_EVENT_COLUMNS = EVENT_COLUMNS + CATEGORY_LEVELS

PROFILE_SCHEMA = {
    "user_id": "bigint",
    "total_views": "bigint",
    "total_carts": "bigint",
    "total_purchases": "bigint",
    "avg_price": "double",
    "max_price": "double",
    "purchased": "int",
    "total_events": "bigint",
    "cart_rate": "double",
    "purchase_rate": "double",
    "avg_hour": "double",
    "hour_std": "double",
    "active_days": "bigint",
    "num_categories": "bigint",
    "num_products": "bigint",
    "price_std": "double",
    "min_price": "double",
    "has_carted": "int",
    "high_activity": "int",
    "multi_category": "int",
}

BEHAVIOR_SCHEMA = {
    "user_id": "bigint",
    "total_events": "bigint",
    "num_products": "bigint",
    "num_categories": "bigint",
    "num_sessions": "bigint",
    "active_duration": "double",
    "mean_delta_time": "double",
    "min_delta_time": "double",
    "max_delta_time": "double",
    "std_delta_time": "double",
    "median_delta_time": "double",
    "view": "bigint",
    "cart": "bigint",
    "purchase": "bigint",
    "remove_from_cart": "bigint",
    "view_to_cart_rate": "double",
    "cart_to_purchase_rate": "double",
    "remove_to_view_rate": "double",
    "purchase_per_event": "double",
    "avg_session_len": "double",
    "max_session_len": "bigint",
    "std_session_len": "double",
    "median_session_len": "double",
    "time_to_first_purchase": "double",
    "fast_purchase": "int",
    "top_category": "string",
    "entropy": "double",
    "avg_repeat_view": "double",
    "max_repeat_view": "bigint",
    "median_repeat_view": "double",
    "avg_price": "double",
    "max_price": "double",
    "min_price": "double",
    "std_price": "double",
    "median_price": "double",
    "user_avg_category_conversion": "double",
    "user_max_category_conversion": "double",
    "user_min_category_conversion": "double",
    "user_std_category_conversion": "double",
    "user_avg_category_view_volume": "double",
    "top_category_conversion": "double",
    "high_conversion_category_ratio": "double",
    "avg_l2_category_count": "double",
    "max_l2_category_count": "bigint",
    "zero_price_ratio": "double",
    "unknown_category_ratio": "double",
}


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of `columns`; `table_name` is used in the message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The {table_name} lacks the columns: {', '.join(missing)}"
        )


def to_ddl(schema: Mapping[str, str]) -> str:
    """Render a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
