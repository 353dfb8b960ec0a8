"""Queries that turn the user tables into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.joins import join_with_suffix
from aislewise.plans import user_tables
from aislewise.preparation.encoding import Vocabulary
from aislewise.preparation.feature_sets import (
    CATEGORY,
    EVENT_STAGE_FEATURES,
    WIDE_FEATURES,
    build_model_table,
)
from aislewise.preparation.scaling import Scaler
from aislewise.preparation.split import (
    SPLIT,
    assign_split,
    compute_class_weights,
    summarize_split,
    filter_train_users,
)
from aislewise.queries.inputs import load_user_tables, user_table_paths
from aislewise.schemas import LABEL, USER
from aislewise.sources.tables import load, table_path
from aislewise.workspace import cached, new_scratch_path

_COUNT_COLUMNS = (
    "total_views",
    "total_carts",
    "total_events",
    "active_days",
    "num_categories",
    "num_products",
)
_CONTINUOUS_COLUMNS = (
    "avg_price",
    "max_price",
    "min_price",
    "price_std",
    "cart_rate",
    "avg_hour",
    "hour_std",
)
_FLAG_COLUMNS = ("has_carted", "high_activity", "multi_category")


def prepare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop label-derived columns from the profile table and assign a stratified 80/20 train/test split."""
    output_path = table_path(new_scratch_path(spark, "split"), "users")
    users = user_tables.split_profile(
        spark, table_path(data_dir, "profile_archive"), output_path
    )
    return users.select(
        USER, SPLIT, LABEL, *_COUNT_COLUMNS, *_CONTINUOUS_COLUMNS, *_FLAG_COLUMNS
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, feature count and buyer share for each split of the model table."""
    return summarize_split(
        user_tables.load_modelling_users(spark, *user_table_paths(data_dir))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test counts per class, with weights that correct for class imbalance."""
    return compute_class_weights(assign_split(load(spark, data_dir, "profile_archive")))


def join_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the profile and behavior tables, suffixing conflicting behavior column names with `_event`."""
    profile, behavior = load_user_tables(spark, data_dir)
    return join_with_suffix(profile, behavior, USER, "_event")


def merge_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both user tables, dropping label-derived and duplicate columns."""
    model_table = build_model_table(*load_user_tables(spark, data_dir))
    return model_table.select(USER, LABEL, *WIDE_FEATURES, CATEGORY)


def cap_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the price features at the training set's 1st and 99th percentiles."""
    return user_tables.cap_features(
        spark, *user_table_paths(data_dir), new_scratch_path(spark, "caps")
    )["features"]


def price_cap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds used to cap each price feature."""
    return user_tables.cap_features(
        spark, *user_table_paths(data_dir), new_scratch_path(spark, "caps")
    )["bounds"]


def standardized_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the 30 event-stage features using training set statistics."""
    output_dir = new_scratch_path(spark, "matrix")
    return user_tables.standardize_features(
        spark, *user_table_paths(data_dir), output_dir
    )["features"]


def feature_scaling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set median, mean and standard deviation of each event-stage feature."""
    train = filter_train_users(
        user_tables.load_modelling_users(spark, *user_table_paths(data_dir))
    )
    with cached(train):
        return Scaler.fit(train, EVENT_STAGE_FEATURES).to_table(spark)


def encode_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's top category as an ordinal code, a vocabulary index and a one-hot array."""
    users = user_tables.load_modelling_users(spark, *user_table_paths(data_dir)).select(
        USER, SPLIT, CATEGORY
    )
    vocabulary = Vocabulary.fit(filter_train_users(users), CATEGORY)
    return vocabulary.encode(users).withColumn("one_hot", vocabulary.one_hot())
