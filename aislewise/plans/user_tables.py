"""Jobs that build the user tables and split them for modelling."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.features.behavior import UserBehavior
from aislewise.features.profile import user_profile
from aislewise.functions.numeric import clip
from aislewise.preparation.feature_sets import (
    CAPPED_FEATURES,
    EVENT_STAGE_FEATURES,
    LABEL_DERIVED_COLUMNS,
    build_model_table,
)
from aislewise.preparation.scaling import Caps, Scaler
from aislewise.preparation.split import (
    SEED,
    SPLIT,
    TEST_FRACTION,
    assign_split,
    summarize_split,
    filter_train_users,
)
from aislewise.schemas import LABEL, USER
from aislewise.sources.files import require_no_path_overlap
from aislewise.sources.tables import read_events, read_users, write_table, write_tables
from aislewise.workspace import cached

logger = logging.getLogger(__name__)


def build_profile(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Build and write the 20-column user profile table from a raw event log."""
    require_no_path_overlap(spark, log, output)
    return write_table(user_profile(read_events(spark, log)), output)


def build_behavior(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Build and write the 46-column behaviour table from cleaned events."""
    require_no_path_overlap(spark, events, output)
    return write_table(UserBehavior(read_events(spark, events)).table(), output)


def split_profile(
    spark: SparkSession,
    profile: str,
    output: str,
    *,
    drop: Sequence[str] = LABEL_DERIVED_COLUMNS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: bool = True,
) -> DataFrame:
    """Write the profile with a `split` column, the cart rate clipped to [0, 1] and the columns in `drop` removed."""
    require_no_path_overlap(spark, profile, output)
    users_df = read_users(spark, profile).drop(*drop)
    if "cart_rate" in users_df.columns:
        users_df = users_df.withColumn("cart_rate", clip(col("cart_rate"), 0.0, 1.0))
    features = [name for name in users_df.columns if name not in (USER, SPLIT, LABEL)]
    split_df = write_table(
        assign_split(users_df, test_share, seed, stratify).select(
            USER, SPLIT, LABEL, *features
        ),
        output,
    )
    for row in summarize_split(split_df).collect():
        logger.info("%s: %d users, %d features, buyer share %s", *row)
    return split_df


def load_modelling_users(
    spark: SparkSession, profile: str, behavior: str | None = None
) -> DataFrame:
    """Load one or both user tables into the modelling table used by all model jobs, with train/test split assigned."""
    return build_model_table(
        assign_split(read_users(spark, profile)),
        read_users(spark, behavior) if behavior else None,
    )


def cap_features(
    spark: SparkSession,
    profile: str,
    behavior: str,
    output: str,
    *,
    features: Sequence[str] = CAPPED_FEATURES,
) -> dict[str, DataFrame]:
    """Write the `features`, capped at the training set's 1st and 99th percentiles, and the fitted `bounds`."""
    users_df = load_modelling_users(spark, profile, behavior).select(
        USER, SPLIT, *features
    )
    with cached(users_df):
        caps = Caps.fit(filter_train_users(users_df), features)
        return write_tables(
            spark,
            {"features": caps.apply(users_df), "bounds": caps.to_table(spark)},
            output,
        )


def standardize_features(
    spark: SparkSession,
    profile: str,
    behavior: str,
    output: str,
    *,
    features: Sequence[str] = EVENT_STAGE_FEATURES,
) -> dict[str, DataFrame]:
    """Write the `features`, imputed with the training median and standardised, and the scaler statistics (`figures`)."""
    users_df = load_modelling_users(spark, profile, behavior).select(
        USER, SPLIT, LABEL, *features
    )
    with cached(users_df):
        scaler = Scaler.fit(filter_train_users(users_df), features)
        scaled_df = users_df.select(USER, SPLIT, LABEL, *scaler.scaled_columns())
        return write_tables(
            spark, {"features": scaled_df, "figures": scaler.to_table(spark)}, output
        )
