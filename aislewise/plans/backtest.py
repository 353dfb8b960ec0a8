"""Walk-forward backtest of the purchase model.

Features computed over a whole month leak that month's label. Here the label window is strictly after the feature
window, and each model is fitted only on data available at its cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.errors import InputError
from aislewise.evaluation.metrics import evaluate
from aislewise.features.profile import profile_snapshots
from aislewise.models.linear import LinearLearner
from aislewise.models.purchase_model import Learner, PurchaseModel
from aislewise.operators.reshape import union_all
from aislewise.operators.small_tables import create_small_table
from aislewise.preparation.feature_sets import COMPARISON_STAGES
from aislewise.schemas import LABEL, USER
from aislewise.session import run_concurrently
from aislewise.sources.tables import read_events, table_path, write_table
from aislewise.workspace import materialize

WINDOW_DAYS = 7

_PREDICTION_SCHEMA = f"cutoff date, {USER} bigint, actual int, pred_score double"


def backtest(
    spark: SparkSession,
    log: str,
    output: str,
    cutoffs: Sequence[date],
    *,
    window_days: int = WINDOW_DAYS,
    learner: Learner = LinearLearner(),
) -> dict[str, DataFrame]:
    """Predict which users purchase in the `window_days` after each cutoff, and evaluate against actual outcomes.

    Each model is trained on the snapshot from one window earlier, whose labels are complete by the cutoff. Cutoffs
    with an empty training snapshot are skipped. Writes and returns `predictions` and per-cutoff `metrics`.
    """
    if window_days < 1 or not cutoffs:
        raise InputError("A backtest needs a cutoff and a window of at least one day.")
    window = timedelta(days=window_days)
    snapshot_dates = sorted(
        {day for cutoff in cutoffs for day in (cutoff - window, cutoff)}
    )
    snapshots_df = materialize(
        profile_snapshots(read_events(spark, log), snapshot_dates, window_days)
    )
    available_dates = {
        row.cutoff for row in snapshots_df.select("cutoff").distinct().collect()
    }

    def fit_and_predict(cutoff: date) -> DataFrame:
        train_df, test_df = (
            snapshots_df.filter(col("cutoff") == day)
            for day in (cutoff - window, cutoff)
        )
        model = PurchaseModel.fit(learner, train_df, COMPARISON_STAGES["baseline"])
        return model.score(test_df).select(
            "cutoff", USER, col(LABEL).alias("actual"), "pred_score"
        )

    scored_dfs = run_concurrently(
        spark,
        {
            day: partial(fit_and_predict, day)
            for day in cutoffs
            if day - window in available_dates
        },
    )
    unioned_df = union_all(
        [create_small_table(spark, [], _PREDICTION_SCHEMA), *scored_dfs.values()]
    )
    predictions_df = write_table(unioned_df, table_path(output, "predictions"))
    metrics_df = write_table(
        evaluate(predictions_df, by=["cutoff"]), table_path(output, "metrics")
    )
    return {"predictions": predictions_df, "metrics": metrics_df}
