"""Queries that select features and train, explain and compare purchase models."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislewise.features.profile import favourite_values, user_profile
from aislewise.models.inputs import Preprocessor, TrainingSet
from aislewise.models.linear import LinearLearner
from aislewise.models.network import NetworkLearner
from aislewise.models.purchase_model import Learner, PurchaseModel
from aislewise.models.selection import find_correlated_features, fit_sparse_logistic
from aislewise.models.trees import BoostedLearner, forest_importances, importance_table
from aislewise.plans.backtest import backtest
from aislewise.plans.comparison import compare_models, tune_models
from aislewise.plans.selection import select_features
from aislewise.plans.study import run_study
from aislewise.plans.training import (
    PREDICTION_COLUMNS,
    score_log,
    train_by_type,
    train_model,
)
from aislewise.plans.user_tables import load_modelling_users
from aislewise.preparation.feature_sets import (
    CANDIDATE_FEATURES,
    COMPARISON_STAGES,
    TRAINING_STAGES,
    FeatureSet,
)
from aislewise.preparation.split import filter_train_users
from aislewise.queries.inputs import user_table_paths
from aislewise.schemas import LABEL, USER
from aislewise.sources.tables import load, table_path, write_table
from aislewise.workspace import cached, new_scratch_path

_CANDIDATES = FeatureSet("candidates", CANDIDATE_FEATURES)
_TOP_VALUE_COLUMNS = {"brand": "top_brand", "category_code": "top_code"}
_WEEKLY_CUTOFFS = (date(2025, 5, 11), date(2025, 5, 18), date(2025, 5, 25))


@contextmanager
def _cached_training_users(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> Iterator[DataFrame]:
    train = filter_train_users(
        load_modelling_users(spark, *user_table_paths(data_dir))
    ).select(USER, LABEL, *features.columns)
    with cached(train):
        yield train


def _build_training_set(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> TrainingSet:
    with _cached_training_users(spark, data_dir, features) as train:
        return TrainingSet.build(train, Preprocessor.fit(train, features))


def _fit_and_explain(
    spark: SparkSession, data_dir: str, learner: Learner, features: FeatureSet
) -> DataFrame:
    return PurchaseModel.fit_prepared(
        learner, _build_training_set(spark, data_dir, features)
    ).explain(spark)


def _predict_test_users(
    spark: SparkSession, data_dir: str, learner: Learner, with_features: bool = False
) -> DataFrame:
    profile_path, behavior_path = user_table_paths(data_dir)
    output_dir = new_scratch_path(spark, "model")
    report = train_model(
        spark,
        learner,
        profile_path,
        output_dir,
        behavior=behavior_path,
        with_features=with_features,
    )
    return report["predictions"].select(*PREDICTION_COLUMNS)


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate features, flagging those highly correlated with an earlier candidate."""
    with _cached_training_users(spark, data_dir, _CANDIDATES) as train:
        return find_correlated_features(train, CANDIDATE_FEATURES)


def l1_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate feature coefficients from a class-balanced, L1-regularized logistic regression."""
    return fit_sparse_logistic(
        _build_training_set(spark, data_dir, _CANDIDATES)
    ).to_table(spark)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the event-stage features by importance in a class-balanced random forest."""
    return importance_table(
        spark,
        forest_importances(
            _build_training_set(spark, data_dir, COMPARISON_STAGES["event"])
        ),
    )


def feature_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capping, correlation pruning, L1 selection and random forest results per candidate feature."""
    return select_features(
        spark, *user_table_paths(data_dir), new_scratch_path(spark, "selection")
    )["features"]


def linear_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear probability model and score the test set."""
    return _predict_test_users(spark, data_dir, LinearLearner(), with_features=True)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients for the standardized numeric features, largest first."""
    return _fit_and_explain(
        spark, data_dir, LinearLearner(), TRAINING_STAGES["behavior"]
    )


def boosted_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-weighted boosted trees and score the test set."""
    return _predict_test_users(spark, data_dir, BoostedLearner())


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by their share of total gain."""
    return _fit_and_explain(
        spark, data_dir, BoostedLearner(), TRAINING_STAGES["category"]
    )


def embedding_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural classifier with a top-category embedding and score the test set."""
    return _predict_test_users(spark, data_dir, NetworkLearner())


def network_training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch loss of the network trained without categorical features."""
    return _fit_and_explain(
        spark, data_dir, NetworkLearner(), COMPARISON_STAGES["event"]
    )


def model_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for three models across three feature stages."""
    return compare_models(
        spark, *user_table_paths(data_dir), new_scratch_path(spark, "comparison")
    )


def tune_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions and score deciles for the four final models, each at its best threshold."""
    report = tune_models(
        spark, *user_table_paths(data_dir), new_scratch_path(spark, "tuning")
    )
    return report["tuned_predictions"].drop("pred_label")


def train_by_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three models on the profile plus each user's top brand and category code, and score the test set."""
    raw_events = load(spark, data_dir, "raw_events")
    output_dir = new_scratch_path(spark, "by-type")
    users_path = table_path(output_dir, "users")
    write_table(
        user_profile(raw_events).join(
            favourite_values(raw_events, _TOP_VALUE_COLUMNS), USER, "left"
        ),
        users_path,
    )
    report = train_by_type(spark, users_path, output_dir)
    roles = [row.role for row in report["inputs"].collect()]
    role_counts = {
        f"{role}_inputs": lit(roles.count(role)) for role in ("numeric", "categorical")
    }
    return report["predictions"].withColumns(role_counts)


def purchase_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's next-week purchase score and actual label at three Sunday cutoffs in May 2025."""
    events_path = table_path(data_dir, "raw_events")
    output_dir = new_scratch_path(spark, "backtest")
    return backtest(spark, events_path, output_dir, _WEEKLY_CUTOFFS)["predictions"]


def score_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user in the raw event log with a linear model trained on the archived profile table."""
    profile_path = table_path(data_dir, "profile_archive")
    events_path = table_path(data_dir, "raw_events")
    return score_log(
        spark,
        LinearLearner(),
        profile_path,
        events_path,
        new_scratch_path(spark, "scoring"),
    )


def log_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw events to the model comparison."""
    return run_study(
        spark, table_path(data_dir, "raw_events"), new_scratch_path(spark, "study")
    )
