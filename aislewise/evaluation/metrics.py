"""Evaluation metrics for model predictions.

Input rows have `actual` (1 for a buyer) and `pred_score` (0 to 1). Metrics are grouped by the `by` columns, so one
pass can evaluate many models. By default, a group is one run of a model on a feature set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from aislewise.functions.numeric import clip, ratio_or_zero
from aislewise.operators.ordering import with_running_totals

RUN_KEYS = ("model", "feature_set")
DECISION_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "pr_auc",
    "mcc",
    "log_loss",
)

# Scores of exactly 0 and 1 occur, and would make the log loss infinite.
_LOG_LOSS_EPSILON = 2.0**-52


def is_buyer() -> Column:
    """Return a predicate matching users whose true label is positive."""
    return col("actual") == 1


def confusion_metrics(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn"
) -> dict[str, Column]:
    """Return metric expressions derived from a confusion matrix. A metric is 0 when its denominator is 0."""
    true_pos, false_pos, false_neg, true_neg = (
        col(name).cast("double") for name in (tp, fp, fn, tn)
    )
    marginal_product = (
        (true_pos + false_pos)
        * (true_pos + false_neg)
        * (true_neg + false_pos)
        * (true_neg + false_neg)
    )
    return {
        "accuracy": ratio_or_zero(
            true_pos + true_neg, true_pos + false_pos + false_neg + true_neg
        ),
        "precision": ratio_or_zero(true_pos, true_pos + false_pos),
        "recall": ratio_or_zero(true_pos, true_pos + false_neg),
        "f1": ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        "fpr": ratio_or_zero(false_pos, false_pos + true_neg),
        "mcc": ratio_or_zero(
            true_pos * true_neg - false_pos * false_neg, sqrt(marginal_product)
        ),
    }


def confusion_counts(
    scores: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn`, treating scores at or above `threshold` as positive predictions."""
    predicted = col("pred_score") >= threshold
    actual = is_buyer()
    return scores.groupBy(*by).agg(
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    )


def compute_threshold_counts(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, *, spread: bool = True
) -> DataFrame:
    """Return class counts for each distinct score (`threshold`), numbered by `point` in descending order.

    `buyers` and `others` count the users at that score, `tp` and `fp` those at or above it, and `all_buyers` and
    `all_others` the whole group. Disable `spread` only for scores known to have low cardinality.
    """
    score_counts = scores.groupBy(*by, col("pred_score").alias("threshold")).agg(
        count_if(is_buyer()).alias("buyers"),
        count_if(~is_buyer()).alias("others"),
        lit(1).alias("rungs"),
    )
    cumulative = with_running_totals(
        score_counts,
        by,
        [desc("threshold")],
        ["buyers", "others", "rungs"],
        spread=spread,
    )
    return cumulative.selectExpr(
        *by,
        "rungs_running AS point",
        "threshold",
        "buyers",
        "others",
        "buyers_running AS tp",
        "others_running AS fp",
        "buyers_total AS all_buyers",
        "others_total AS all_others",
    )


def ranking_aggregates() -> list[Column]:
    """Return aggregates over threshold counts for ROC AUC (ties count half) and non-interpolated average precision."""
    return [
        expr(
            "try_divide(sum(others * (tp - buyers / 2)), double(sum(buyers)) * sum(others)) AS roc_auc"
        ),
        expr("try_divide(sum(buyers * (tp / (tp + fp))), sum(buyers)) AS pr_auc"),
    ]


def evaluate(
    scores: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and all `METRICS`. ROC AUC and PR AUC are null if a required class is absent."""
    positives = col("buyers")
    negatives = col("others")
    predicted = col("threshold") >= threshold
    prob = clip(col("threshold"), _LOG_LOSS_EPSILON, 1 - _LOG_LOSS_EPSILON)
    confusion_cells = {
        "tp": (predicted, positives),
        "fp": (predicted, negatives),
        "fn": (~predicted, positives),
        "tn": (~predicted, negatives),
    }
    return (
        compute_threshold_counts(scores, by)
        .groupBy(*by)
        .agg(
            *ranking_aggregates(),
            (
                F.sum(-positives * log(prob) - negatives * log(1 - prob))
                / F.sum(positives + negatives)
            ).alias("log_loss"),
            *[
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, (condition, count) in confusion_cells.items()
            ],
        )
        .withColumns(confusion_metrics())
        .select(*by, *CONFUSION_COLUMNS, *METRICS)
    )


def build_classification_report(
    scores: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and support-weighted averages."""
    positive_metrics = confusion_metrics()
    negative_metrics = confusion_metrics(tp="tn", fp="fn", fn="fp", tn="tp")
    positives = expr("tp + fn")
    negatives = expr("tn + fp")

    def build_row(label: str, positive_weight: Column, support: Column) -> Column:
        return struct(
            lit(label).alias("label"),
            positive_weight.alias("weight"),
            support.alias("support"),
        )

    report_rows = array(
        build_row("0", lit(0.0), negatives),
        build_row("1", lit(1.0), positives),
        build_row("macro avg", lit(0.5), positives + negatives),
        build_row(
            "weighted avg",
            ratio_or_zero(positives, positives + negatives),
            positives + negatives,
        ),
    )
    weight = col("weight")
    weighted_metrics = [
        (weight * positive_metrics[name] + (1 - weight) * negative_metrics[name]).alias(
            name
        )
        for name in ("precision", "recall", "f1")
    ]
    counts = confusion_counts(scores, by, threshold)
    return counts.select("*", inline(report_rows)).select(
        *by, "label", *weighted_metrics, "support"
    )


def compute_regression_metrics(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute RMSE, MAE and R-squared of the score, clipped to [0, 1], against the label."""
    error = clip(col("pred_score"), 0.0, 1.0) - col("actual")
    positive_rate = avg("actual")
    return scores.groupBy(*by).agg(
        F.count("*").alias("users"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(avg(error * error), positive_rate * (1 - positive_rate))).alias(
            "r2"
        ),
    )
