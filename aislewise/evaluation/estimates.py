"""Approximate ranking metrics for prediction tables that are too large to sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from aislewise.evaluation.metrics import (
    RUN_KEYS,
    is_buyer,
    ranking_aggregates,
    compute_threshold_counts,
)
from aislewise.operators.skew import LookupTable

_SEARCH_STEPS = 12
_NUM_SPLITS = 2**_SEARCH_STEPS - 1
_PERCENTILE_ACCURACY = 20_000


def estimate_ranking_metrics(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Estimate ROC AUC and average precision by grouping scores into a bounded number of bins.

    The split points are quantiles of the buyers' scores. Each split point gets its own bin, as does each interval
    between two splits. An interval therefore holds under 0.05% of the buyers, however tightly the scores cluster,
    which keeps ROC AUC within 0.001 and average precision within 0.01 of the exact values.
    """
    probabilities = ", ".join(
        f"{step / (_NUM_SPLITS - 1)}D" for step in range(_NUM_SPLITS)
    )
    splits = expr(
        f"array_distinct(percentile_approx(pred_score, array({probabilities}), {_PERCENTILE_ACCURACY})) AS cuts"
    )
    with_splits = LookupTable(
        scores.filter(is_buyer()).groupBy(*by).agg(splits), by
    ).attach_to(scores)

    # Count the split points below each score with a binary search, unrolled so that it stays in generated code.
    with_splits = with_splits.withColumn("below", lit(0))
    for stride in (2**power for power in reversed(range(_SEARCH_STEPS))):
        next_index = expr(
            f"below + if(get(cuts, below + {stride - 1}) < pred_score, {stride}, 0)"
        )
        with_splits = with_splits.withColumn("below", next_index)
    binned = with_splits.withColumn(
        "pred_score", expr("2 * below + if(get(cuts, below) = pred_score, 1, 0)")
    )

    return (
        compute_threshold_counts(binned, by, spread=False)
        .groupBy(*by)
        .agg(
            *ranking_aggregates(),
            expr("sum(buyers + others) AS users"),
            F.sum("buyers").alias("buyers"),
        )
        .select(*by, "users", "buyers", "roc_auc", "pr_auc")
    )
