"""Data quality audit queries."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.audits import estimates, events, merges, users
from aislewise.operators.correlation import correlate, correlate_with
from aislewise.operators.distributions import describe_columns, summarize_missing_values
from aislewise.operators.reshape import union_with_source
from aislewise.plans.audits import (
    Report,
    audit_catalogue,
    audit_events,
    audit_merge,
    audit_profile,
)
from aislewise.preparation.feature_sets import LABEL_DERIVED_COLUMNS
from aislewise.queries.inputs import USER_TABLES, load_user_tables, user_table_paths
from aislewise.schemas import EVENT_COLUMNS, LABEL
from aislewise.sources.tables import load, table_path
from aislewise.workspace import new_scratch_path


def _run_event_audit(spark: SparkSession, data_dir: str) -> Report:
    return audit_events(
        spark,
        table_path(data_dir, "event_archive"),
        new_scratch_path(spark, "event-audit"),
    )


def _run_profile_audit(spark: SparkSession, data_dir: str) -> Report:
    return audit_profile(
        spark,
        table_path(data_dir, "profile_archive"),
        new_scratch_path(spark, "profile-audit"),
    )


def _run_merge_audit(spark: SparkSession, data_dir: str) -> Report:
    profile_path, behavior_path = user_table_paths(data_dir)
    return audit_merge(
        spark, profile_path, behavior_path, new_scratch_path(spark, "merge-audit")
    )


def audit_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of whether the event archive is ready for feature engineering."""
    return _run_event_audit(spark, data_dir)["summary"]


def event_table_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event archive audit check, including schema checks."""
    return _run_event_audit(spark, data_dir)["findings"]


def audit_event_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw event columns by null count, highest first."""
    return summarize_missing_values(
        load(spark, data_dir, "raw_events").select(*EVENT_COLUMNS)
    )


def audit_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw event timestamps parse and report their range."""
    return events.time_report(load(spark, data_dir, "raw_events"))


def audit_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by type and flag invalid types."""
    return events.type_report(load(spark, data_dir, "raw_events"))


def audit_event_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw event prices, with a warning status if any are negative."""
    return events.price_report(load(spark, data_dir, "raw_events"))


def audit_categories_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and cardinality of archived category codes, levels and brands, and write example values."""
    output_dir = new_scratch_path(spark, "catalogue-audit")
    return audit_catalogue(spark, table_path(data_dir, "event_archive"), output_dir)[
        "categories_brands"
    ]


def category_brand_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten category codes and brands in the event archive."""
    return events.first_codes_and_brands(load(spark, data_dir, "event_archive"))


def audit_busiest_user_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that events for the ten most active users are stored in timestamp order."""
    return events.busiest_user_order(load(spark, data_dir, "event_archive"))


def audit_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of whether the profile table is ready for modelling."""
    return _run_profile_audit(spark, data_dir)["summary"]


def user_table_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profile audit check, including the columns to drop before modelling."""
    return _run_profile_audit(spark, data_dir)["findings"]


def describe_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each numeric column of both user tables."""
    tables = {name: load(spark, data_dir, name) for name in USER_TABLES}
    return union_with_source(
        {name: describe_columns(df, users.measures(df)) for name, df in tables.items()},
        "table_name",
    )


def audit_user_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme outliers (outside the 3 * IQR fences) in each numeric profile column."""
    return users.far_outliers(load(spark, data_dir, "profile_archive"))


def correlated_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated pairs of profile columns."""
    profile_df = load(spark, data_dir, "profile_archive")
    return users.redundant_pairs(
        spark, correlate(profile_df, users.measures(profile_df))
    )


def audit_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the purchase-derived profile columns for label leakage."""
    return users.label_leaks(
        correlate_with(
            load(spark, data_dir, "profile_archive"), LABEL_DERIVED_COLUMNS, LABEL
        )
    )


def cart_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cart counts per user, overall and among buyers."""
    return users.cart_counts(load(spark, data_dir, "profile_archive"))


def audit_merge_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of whether the two user tables join one-to-one."""
    return _run_merge_audit(spark, data_dir)["summary"]


def merge_readiness_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per join audit check, including join key type checks."""
    return _run_merge_audit(spark, data_dir)["findings"]


def shared_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs present in both user tables."""
    return merges.shared_keys(*load_user_tables(spark, data_dir))


def unmatched_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs present in only one of the user tables."""
    return merges.unmatched_keys(*load_user_tables(spark, data_dir))


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row fan-out from joining the profile table to the event archive."""
    return merges.join_fanout(
        load(spark, data_dir, "profile_archive"), load(spark, data_dir, "event_archive")
    )


def audit_join_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each column added by left joining the profile to the behavior or event table."""
    profile_df = load(spark, data_dir, "profile_archive")
    null_rates = {
        name: merges.missing_after_join(profile_df, load(spark, data_dir, name))
        for name in ("behavior_archive", "event_archive")
    }
    return union_with_source(null_rates, "right_table")


def approx_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, session, product and buyer counts in the raw events, per day and overall."""
    return estimates.estimate_event_volume(load(spark, data_dir, "raw_events"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capping bounds, quartiles and median of each behavior feature."""
    behavior_df = load(spark, data_dir, "behavior_archive")
    return estimates.estimate_quantiles(behavior_df, users.measures(behavior_df))


def approx_busiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten users by raw event count without computing a count for every user."""
    return estimates.estimate_top_users(load(spark, data_dir, "raw_events"))
