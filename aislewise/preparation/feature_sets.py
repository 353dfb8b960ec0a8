"""Feature set definitions for the user profile and behaviour tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aislewise.operators.reshape import numeric_columns
from aislewise.schemas import LABEL, USER, require_columns

CATEGORY = "top_category"

# Profile columns derived from purchases leak the label. Sums and ratios of other columns are also excluded.
LABEL_DERIVED_COLUMNS = ("total_purchases", "purchase_rate")
PROFILE_EXCLUDED_COLUMNS = (*LABEL_DERIVED_COLUMNS, "total_events", "cart_rate")

# Behaviour columns that leak the label, through the user's own purchases or category rates over all users.
BEHAVIOR_LEAKAGE_COLUMNS = (
    "purchase",
    "purchase_per_event",
    "cart_to_purchase_rate",
    "time_to_first_purchase",
    "fast_purchase",
    "user_avg_category_conversion",
    "user_max_category_conversion",
    "user_min_category_conversion",
    "user_std_category_conversion",
    "top_category_conversion",
    "high_conversion_category_ratio",
)
# Behaviour columns that duplicate a profile column under another name.
BEHAVIOR_REDUNDANT_COLUMNS = ("view", "cart")

BASELINE_FEATURES = (
    "total_views",
    "total_carts",
    "active_days",
    "num_categories",
    "num_products",
    "avg_price",
    "price_std",
    "min_price",
    "avg_hour",
    "hour_std",
    "has_carted",
    "high_activity",
    "multi_category",
)
# Order matters: when two candidates are highly correlated, pruning keeps the first.
CANDIDATE_FEATURES = (
    *BASELINE_FEATURES,
    "num_sessions",
    "active_duration",
    "mean_delta_time",
    "std_delta_time",
    "median_delta_time",
    "avg_session_len",
    "max_session_len",
    "std_session_len",
    "view_to_cart_rate",
    "remove_to_view_rate",
    "remove_from_cart",
    "entropy",
    "avg_repeat_view",
    "max_repeat_view",
    "median_repeat_view",
    "std_price",
    "median_price",
    "avg_l2_category_count",
    "max_l2_category_count",
    "zero_price_ratio",
    "unknown_category_ratio",
)
EVENT_STAGE_FEATURES = tuple(
    name
    for name in CANDIDATE_FEATURES
    if name
    not in ("remove_to_view_rate", "remove_from_cart", "std_price", "median_price")
)
WIDE_FEATURES = (
    *CANDIDATE_FEATURES,
    "max_price",
    "min_delta_time",
    "max_delta_time",
    "median_session_len",
    "user_avg_category_view_volume",
)
CAPPED_FEATURES = ("price_std", "std_price", "median_price")


@dataclass(frozen=True)
class FeatureSet:
    """A named set of numeric and categorical features."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @classmethod
    def by_type(
        cls, name: str, df: DataFrame, exclude: Sequence[str] = ()
    ) -> "FeatureSet":
        """Infer a feature set from the schema, skipping `exclude`. Non-numeric columns are treated as categorical."""
        numeric = tuple(numeric_columns(df, exclude))
        return cls(
            name,
            numeric,
            tuple(
                column for column in df.columns if column not in (*numeric, *exclude)
            ),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns, numeric first and then categorical."""
        return (*self.numeric, *self.categorical)


def _index_by_name(*feature_sets: FeatureSet) -> dict[str, FeatureSet]:
    return {feature_set.name: feature_set for feature_set in feature_sets}


# Stages for training a single model on all usable features.
TRAINING_STAGES = _index_by_name(
    FeatureSet("profile", (*BASELINE_FEATURES, "max_price")),
    FeatureSet("behavior", WIDE_FEATURES),
    FeatureSet("category", WIDE_FEATURES, (CATEGORY,)),
)
# Stages for comparing models on the features retained by feature selection.
COMPARISON_STAGES = _index_by_name(
    FeatureSet("baseline", BASELINE_FEATURES),
    FeatureSet("event", EVENT_STAGE_FEATURES),
    FeatureSet("category", EVENT_STAGE_FEATURES, (CATEGORY,)),
)


def build_model_table(
    profile_df: DataFrame, behavior_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per profile user with the label and all usable features. Missing behaviour features are null."""
    require_columns(profile_df, [USER, LABEL], "profile table")
    users_df = profile_df.drop(*PROFILE_EXCLUDED_COLUMNS)
    if behavior_df is None:
        return users_df
    require_columns(behavior_df, [USER], "behaviour table")
    profile_columns = [name for name in profile_df.columns if name != USER]
    return users_df.join(
        behavior_df.drop(
            *BEHAVIOR_LEAKAGE_COLUMNS, *BEHAVIOR_REDUNDANT_COLUMNS, *profile_columns
        ),
        USER,
        "left",
    )
