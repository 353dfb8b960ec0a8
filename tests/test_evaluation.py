import math
import random

import pytest

from aislewise.evaluation import metrics
from aislewise.operators.small_tables import create_small_table
from tests.support import rows

EXAMPLE_SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def make_scores(session, values=EXAMPLE_SCORES):
    return create_small_table(session, values, "actual int, pred_score double")


def test_metrics_match_hand_computed_values(spark):
    assert metrics.evaluate(make_scores(spark), by=()).first() == pytest.approx(
        (1, 0, 1, 2, 0.75, 1.0, 0.5, 0.666667, 0.75, 0.833333, 0.577350, 0.472288),
        abs=1e-6,
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(large):
    rng = random.Random(1)
    values = [(int(rng.random() < 0.3), rng.randrange(40) / 40) for _ in range(300)]
    positives, negatives = (
        [score for label, score in values if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = metrics.evaluate(make_scores(large, values), by=()).first().roc_auc
    assert auc == pytest.approx(concordant_pairs / len(positives) / len(negatives))


def test_matthews_correlation_does_not_overflow_on_large_counts(spark):
    counts_df = create_small_table(
        spark,
        [(3 * 10**10, 10**10, 10**10, 3 * 10**10)],
        "tp long, fp long, fn long, tn long",
    )
    assert counts_df.select(metrics.confusion_metrics()["mcc"]).first()[
        0
    ] == pytest.approx(0.5)
