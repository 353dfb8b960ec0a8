"""Feature selection job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.models.inputs import Preprocessor, TrainingSet
from aislewise.models.selection import find_correlated_features, fit_sparse_logistic
from aislewise.models.trees import forest_importances
from aislewise.operators.small_tables import create_small_table
from aislewise.plans.user_tables import load_modelling_users
from aislewise.preparation.feature_sets import (
    CANDIDATE_FEATURES,
    CAPPED_FEATURES,
    FeatureSet,
)
from aislewise.preparation.scaling import Caps
from aislewise.preparation.split import filter_test_users, filter_train_users
from aislewise.schemas import LABEL, USER
from aislewise.sources.tables import write_tables
from aislewise.workspace import cached

logger = logging.getLogger(__name__)

_SELECTION_SCHEMA = "feature string, correlated boolean, coefficient double, selected boolean, importance double"


def select_features(
    spark: SparkSession,
    profile: str,
    behavior: str,
    output: str,
    *,
    candidates: Sequence[str] = CANDIDATE_FEATURES
) -> dict[str, DataFrame]:
    """Cap price outliers, drop correlated features, select by sparse logistic regression and rank by forest importance.

    Every step is fitted on the training set only. Writes and returns `features`, `missing_candidates`, `price_caps`,
    and the capped, imputed and scaled `train_matrix` and `test_matrix` of the selected features.
    """
    users_df = load_modelling_users(spark, profile, behavior)
    available = [name for name in candidates if name in users_df.columns]
    missing = [name for name in candidates if name not in available]
    if missing:
        logger.warning("The user tables lack these candidates: %s", ", ".join(missing))

    with cached(users_df):
        caps = Caps.fit(
            filter_train_users(users_df),
            [name for name in CAPPED_FEATURES if name in available],
        )
        capped_df = caps.apply(users_df)
        train_df = filter_train_users(capped_df)

        correlated = {
            row.feature
            for row in find_correlated_features(train_df, available).collect()
            if row.dropped
        }
        retained_features = FeatureSet(
            "distinct", tuple(name for name in available if name not in correlated)
        )
        training_set = TrainingSet.build(
            train_df, Preprocessor.fit(train_df, retained_features)
        )
        sparse_model = fit_sparse_logistic(training_set)

        selected_training_set = training_set.restricted_to(
            FeatureSet("selected", sparse_model.selected)
        )
        importances = (
            forest_importances(selected_training_set) if sparse_model.selected else {}
        )

        selection_rows = [
            (
                name,
                name in correlated,
                sparse_model.coefficients.get(name),
                name in sparse_model.selected,
                importances.get(name),
            )
            for name in available
        ]
        matrix_columns = [
            USER,
            LABEL,
            *selected_training_set.preprocessor.scaler.scaled_columns(),
        ]
        tables = {
            "features": create_small_table(spark, selection_rows, _SELECTION_SCHEMA),
            "missing_candidates": create_small_table(
                spark, [(name,) for name in missing], "feature string"
            ),
            "price_caps": caps.to_table(spark),
            "train_matrix": train_df.select(matrix_columns),
            "test_matrix": filter_test_users(capped_df).select(matrix_columns),
        }
        return write_tables(spark, tables, output)
