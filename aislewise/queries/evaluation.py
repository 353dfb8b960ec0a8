"""Evaluation queries over stored holdout scores. A run is one model on one feature set."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.evaluation import curves, leaderboard, metrics
from aislewise.evaluation.estimates import estimate_ranking_metrics
from aislewise.operators.ordering import sample_rows
from aislewise.schemas import USER
from aislewise.sources.tables import load


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_scores")


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and eight classification metrics for each run."""
    return metrics.evaluate(_load_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.build_classification_report(_load_scores(spark, data_dir))


def score_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics (RMSE, MAE, R2) for each run's scores against the label."""
    return metrics.compute_regression_metrics(_load_scores(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve for each run."""
    return curves.roc_curve(_load_scores(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve for each run."""
    return curves.precision_recall_curve(_load_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics at 101 decision thresholds."""
    return curves.sweep_thresholds(_load_scores(spark, data_dir))


def best_mcc_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Matthews correlation coefficient per threshold and flag each run's best threshold."""
    return curves.mcc_curve(_load_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed purchase rates in each score decile."""
    return curves.calibration(_load_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram with 50 equal-width bins over each run's own score range."""
    return curves.score_distribution(_load_scores(spark, data_dir))


def unit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score histogram per run, using the same 45 bins over [0, 1] for all runs."""
    return curves.score_distribution(
        _load_scores(spark, data_dir), bins=45, limits=(0.0, 1.0)
    )


def sample_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 scored users per run."""
    sample_df = sample_rows(_load_scores(spark, data_dir), USER, by=metrics.RUN_KEYS)
    return sample_df.select(*metrics.RUN_KEYS, USER, "position", "actual", "pred_score")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and metric, flagging the best run per model and overall."""
    return leaderboard.rank_runs(evaluate_scores(spark, data_dir))


def printable_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of formatted metrics per run, marking each metric's best value with a star."""
    return leaderboard.printable_ranking(evaluate_scores(spark, data_dir))


def model_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per model and metric, along with the value for each feature set."""
    return leaderboard.metric_profile(evaluate_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per run without sorting the scores."""
    return estimate_ranking_metrics(_load_scores(spark, data_dir))
