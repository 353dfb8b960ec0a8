"""Transformations that clean the raw event log.

Strings are compared exactly: nothing is trimmed, case-folded or normalised. Row-level transformations also accept
a streaming DataFrame.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from aislewise.functions.numeric import flag, nan_to_null
from aislewise.functions.text import path_part
from aislewise.functions.times import parse_utc, ntz_to_utc
from aislewise.operators.ordering import with_row_number
from aislewise.operators.skew import LookupTable
from aislewise.schemas import (
    ARRIVAL_POSITION,
    CATEGORY_LEVELS,
    CLEAN_EVENT_COLUMNS,
    EVENT_COLUMNS,
    OTHER,
    STORED_POSITION,
    UNKNOWN,
    USER,
    require_columns,
)
from aislewise.workspace import materialize

RARE_SHARE_THRESHOLD = 0.0001
CATEGORY_COLUMNS = ("category_code", *CATEGORY_LEVELS)
FUNNEL_TYPES = ("view", "cart", "purchase")


def is_type(event_type: str) -> Column:
    """Return a predicate matching events of exactly this type."""
    return col("event_type") == event_type


def is_complete() -> Column:
    """Return a predicate matching events that have a type, a product, a price and a user."""
    return expr(
        "event_type IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL"
        " AND price IS NOT NULL AND NOT isnan(price)"
    )


def event_timestamp(events: DataFrame) -> Column:
    """Return `event_time` as a timestamp regardless of its source type. Unparseable strings become null."""
    event_time = col("event_time")
    dtype = dict(events.dtypes)["event_time"]
    if dtype == "timestamp":
        return event_time
    return (
        ntz_to_utc(event_time)
        if dtype == "timestamp_ntz"
        else parse_utc(event_time.cast("string"))
    )


def parse_event_time(events: DataFrame) -> DataFrame:
    """Convert `event_time` to a timestamp."""
    return events.withColumn("event_time", event_timestamp(events))


def normalize_price(events: DataFrame) -> DataFrame:
    """Replace NaN prices with null."""
    return events.withColumn("price", nan_to_null(col("price")))


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Drop events with a missing type, product, price or user."""
    return events.filter(is_complete())


def filter_events(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Keep the events of the given types."""
    return events.filter(col("event_type").isin(*event_types))


def fill_event_defaults(events: DataFrame) -> DataFrame:
    """Fill a missing brand or category code with `unknown`, and a missing category id with 0."""
    return events.fillna({"brand": UNKNOWN, "category_code": UNKNOWN, "category_id": 0})


def split_category_path(events: DataFrame) -> DataFrame:
    """Add the first three segments of the category code as level columns, defaulting to `unknown`."""
    code = col("category_code")
    unknown = lit(UNKNOWN)
    return events.withColumns(
        {
            level: coalesce(path_part(code, index), unknown)
            for index, level in enumerate(CATEGORY_LEVELS)
        }
    )


def add_type_indicators(events: DataFrame) -> DataFrame:
    """Add the 0/1 columns `is_view`, `is_cart` and `is_purchase`."""
    return events.withColumns(
        {f"is_{event_type}": flag(is_type(event_type)) for event_type in FUNNEL_TYPES}
    )


def standardize_events(raw_events: DataFrame) -> DataFrame:
    """Parse timestamps, replace NaN prices with null, fill defaults and split categories, keeping every row."""
    return split_category_path(
        fill_event_defaults(normalize_price(parse_event_time(raw_events)))
    )


def count_category_codes(raw_events: DataFrame) -> DataFrame:
    """Count `events` and `unparseable_times` per category code, the only statistics cleaning needs up front."""
    require_columns(raw_events, EVENT_COLUMNS, "event log")
    unparseable = count_if(
        col("event_time").isNotNull() & event_timestamp(raw_events).isNull()
    ).alias("unparseable_times")
    return materialize(
        fill_event_defaults(raw_events)
        .groupBy("category_code")
        .agg(count("*").alias("events"), unparseable)
    )


def category_value_counts(
    code_counts: DataFrame, rare_share: float = RARE_SHARE_THRESHOLD
) -> DataFrame:
    """Count events per category code and level value from the output of `count_category_codes`.

    Values with fewer than `floor(total_events * rare_share)` events are flagged `is_rare`.
    """
    total_events = code_counts.agg(F.sum("events")).first()[0] or 0
    return (
        split_category_path(code_counts)
        .unpivot("events", list(CATEGORY_COLUMNS), "column_name", "category_value")
        .groupBy("column_name", "category_value")
        .agg(F.sum("events").alias("events"))
        .withColumn(
            "is_rare",
            col("events") < math.floor(total_events * Fraction(str(rare_share))),
        )
    )


def find_frequent_values(
    code_counts: DataFrame, rare_share: float = RARE_SHARE_THRESHOLD
) -> LookupTable:
    """Build a lookup table of non-rare values. Each column has fewer than `2 / rare_share`, regardless of log size."""
    counts = category_value_counts(code_counts, rare_share)
    return LookupTable(
        counts.filter("NOT is_rare").drop("events"), ["column_name", "category_value"]
    )


def collapse_rare_values(
    events: DataFrame,
    frequent_values: LookupTable,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Replace each value not listed for its column in `frequent_values` with `other`."""
    for name in columns:
        with_join_keys = events.withColumns(
            {"column_name": lit(name), "category_value": col(name)}
        )
        collapsed = when(col("is_rare").isNotNull(), col(name)).otherwise(OTHER)
        events = (
            frequent_values.attach_to(with_join_keys)
            .withColumn(name, collapsed)
            .drop(*frequent_values.table.columns)
        )
    return events


def order_events(events: DataFrame) -> DataFrame:
    """Sort by user and event time (nulls last), then arrival order, and add a one-based `row_no`."""
    sort_keys = [
        asc_nulls_last(USER),
        asc_nulls_last("event_time"),
        asc(ARRIVAL_POSITION),
    ]
    return with_row_number(events, sort_keys, STORED_POSITION)


def clean_events(
    raw_events: DataFrame,
    rare_share: float = RARE_SHARE_THRESHOLD,
    code_counts: DataFrame | None = None,
) -> DataFrame:
    """Clean, sort and number the events, keeping duplicate and incomplete rows.

    If `event_seq` is missing, read order is used as arrival order. Pass a precomputed `count_category_codes` result
    as `code_counts` to save a scan.
    """
    require_columns(raw_events, EVENT_COLUMNS, "event log")
    if ARRIVAL_POSITION not in raw_events.columns:
        raw_events = raw_events.withColumn(
            ARRIVAL_POSITION, monotonically_increasing_id()
        )
    events = standardize_events(raw_events.select(ARRIVAL_POSITION, *EVENT_COLUMNS))
    frequent_values = find_frequent_values(
        count_category_codes(raw_events) if code_counts is None else code_counts,
        rare_share,
    )
    # Derive the category levels after sorting to keep the sorted rows narrow. Only a broadcast join preserves the order.
    cleaned = collapse_rare_values(
        split_category_path(order_events(events.drop(*CATEGORY_LEVELS))),
        frequent_values,
    )
    sorted_events = (
        cleaned if frequent_values.is_small else cleaned.orderBy(STORED_POSITION)
    )
    return sorted_events.select(ARRIVAL_POSITION, STORED_POSITION, *CLEAN_EVENT_COLUMNS)
