"""User and category feature queries."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.events.cleaning import filter_events
from aislewise.features.behavior import (
    UserBehavior,
    behavior_before_first_purchase,
    distinct_clean_events,
)
from aislewise.features.categories import conversion_by_category
from aislewise.features.profile import profile_before_first_purchase
from aislewise.plans import late_deliveries, user_tables
from aislewise.sources.tables import load, table_path
from aislewise.workspace import new_scratch_path


def _load_behavior(spark: SparkSession, data_dir: str) -> UserBehavior:
    return UserBehavior(load(spark, data_dir, "event_archive"))


def build_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20-column user profile table, including the purchase label, from raw events."""
    output_path = table_path(new_scratch_path(spark, "profile"), "profile")
    return user_tables.build_profile(
        spark, table_path(data_dir, "raw_events"), output_path
    )


def pre_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline features using only the events before each user's first purchase."""
    return profile_before_first_purchase(load(spark, data_dir, "raw_events"))


def upsert_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from late-arriving events and return the table with each row's `change` type."""
    events_path = table_path(data_dir, "raw_events")
    store_path = new_scratch_path(spark, "profile-store")
    late_deliveries.create_profile_store(spark, events_path, store_path)
    return late_deliveries.refresh_profiles(
        spark, events_path, table_path(data_dir, "late_events"), store_path
    )


def build_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 46-column user behavior table from archived events."""
    output_path = table_path(new_scratch_path(spark, "behavior"), "behavior")
    return user_tables.build_behavior(
        spark, table_path(data_dir, "event_archive"), output_path
    )


def pre_purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavior features using only the events before each user's first purchase."""
    return behavior_before_first_purchase(load(spark, data_dir, "event_archive"))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active duration and event, product, category and session counts."""
    return _load_behavior(spark, data_dir).activity_span()


def user_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user statistics on the time between consecutive events."""
    return _load_behavior(spark, data_dir).gap_stats()


def user_funnel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event counts by type and their view, cart, removal and purchase ratios."""
    return _load_behavior(spark, data_dir).funnel_ratios()


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user statistics on session length, measured in events."""
    return _load_behavior(spark, data_dir).session_stats()


def user_purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time to first purchase."""
    return _load_behavior(spark, data_dir).purchase_timing()


def user_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category, category entropy and statistics on events per subcategory."""
    return _load_behavior(spark, data_dir).category_mix()


def user_repeat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user statistics on repeat views of the same product."""
    return _load_behavior(spark, data_dir).repeat_views()


def user_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics over each user's events."""
    return _load_behavior(spark, data_dir).price_stats()


def user_category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rate statistics for the categories each user viewed."""
    return _load_behavior(spark, data_dir).category_exposure()


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed view-to-purchase rate per top-level category and flag the top quartile."""
    events = filter_events(load(spark, data_dir, "event_archive"), ["view", "purchase"])
    return conversion_by_category(distinct_clean_events(events))
