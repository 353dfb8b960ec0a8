"""Funnel analysis and user segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.exploration import funnels, segments
from aislewise.features.profile import user_profile
from aislewise.plans.exploration import explore
from aislewise.queries.inputs import USER_TABLES, load_user_tables
from aislewise.sources.tables import load, table_path
from aislewise.workspace import new_scratch_path


def _load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "profile_archive")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory analysis tables and return their names and sizes."""
    input_paths = [
        table_path(data_dir, name) for name in ("event_archive", *USER_TABLES)
    ]
    return explore(spark, *input_paths, new_scratch_path(spark, "exploration"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with a view event by cart and purchase outcome, and compute the overall conversion rate."""
    return funnels.funnel_totals(load(spark, data_dir, "event_archive"))


def funnel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five funnel transitions from view through cart to purchase or exit."""
    return funnels.flows_between_stages(session_funnel(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of buyers and non-buyers."""
    return segments.buyer_balance(_load_profile(spark, data_dir))


def cart_by_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users by purchase label and cart usage."""
    return segments.cart_use_by_outcome(_load_profile(spark, data_dir))


def box_summary_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for log-transformed views, price and session length, by purchase label."""
    return segments.log_boxes_by_outcome(*load_user_tables(spark, data_dir))


def category_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter values (nested tail quantile pairs) of per-user category counts, by purchase label."""
    return segments.category_count_tails(_load_profile(spark, data_dir))


def rates_by_quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-to-cart and conversion rates across 25 quantile bins each for views and average price."""
    return segments.shares_by_quantile_bin(_load_profile(spark, data_dir))


def rates_by_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by average session length."""
    return segments.shares_by_session_length(*load_user_tables(spark, data_dir))


def rates_by_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-to-cart and conversion rates for users segmented by average browsed price."""
    return segments.shares_by_price_segment(_load_profile(spark, data_dir))


def price_segments_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-to-cart and conversion rates by price segment from the raw events in a single query plan."""
    return segments.shares_by_price_segment(
        user_profile(load(spark, data_dir, "raw_events"))
    )


def rates_by_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute add-to-cart and conversion rates by the number of categories visited."""
    return segments.shares_by_level(_load_profile(spark, data_dir), "num_categories")


def rates_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by users' average hour of activity."""
    return segments.shares_by_hour(_load_profile(spark, data_dir))


def rates_by_duration_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by quartile of active duration, using equal-sized user groups."""
    return segments.shares_by_duration_quartile(*load_user_tables(spark, data_dir))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the activity and engagement features and the purchase label."""
    return segments.engagement_matrix(_load_profile(spark, data_dir))
