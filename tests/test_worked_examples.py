"""Test reports and features on small inputs against manually calculated expected values."""

import math

import pytest
from aislewise.evaluation import metrics
from aislewise.exploration import funnels, segments
from aislewise.operators.small_tables import create_small_table
from tests.made_up_tables import make_raw_log
from tests.support import rows

# Smoothed rates for the sample log: 1 purchase in 4 views and 1 in 3, with a prior of 20 views at a rate of 2/7.
AUDIO, HOME = (1 + 40 / 7) / 24, (1 + 40 / 7) / 23


def assert_rows(df, expected):
    assert rows(df) == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.fixture(scope="module")
def profile(spark):
    records = [
        (1, 1, 0, 0, 0.0, 0.5, 20.0, 1),
        (2, 1, 2, 1, 2.0, 1.0, 20.5, 1),
        (3, 0, 1, 1, 0.5, 0.0, 400.0, 2),
        (4, 0, 0, 0, 0.0, 0.0, 2000.5, 2),
        (5, 0, 0, 0, 0.0, 0.0, -1.0, 2),
    ]
    schema = (
        "user_id long, purchased int, total_carts long, has_carted int, cart_rate double, purchase_rate double,"
        " avg_price double, num_categories long"
    )
    return create_small_table(spark, records, schema)


@pytest.fixture(scope="module")
def scores(spark):
    return create_small_table(
        spark,
        [(1, 0.9), (1, 0.4), (0, 0.5), (0, 0.6), (0, 0.2)],
        "actual int, pred_score double",
    )


def test_funnel_flows(spark):
    assert_rows(
        funnels.flows_between_stages(funnels.funnel_totals(make_raw_log(spark))),
        [
            ("Cart", "Cart drop-off", 1, 0.5),
            ("Cart", "Purchase", 1, 0.5),
            ("View", "Cart", 2, 0.4),
            ("View", "Exit without action", 2, 0.4),
            ("View", "Purchase", 1, 0.2),
        ],
    )


def test_segments_assign_boundaries_to_lower_bucket_and_drop_invalid_values(
    spark, profile
):
    expected = [(0, "Low", 1, 0, 1), (1, "Mid", 2, 1, 0.5), (3, "Very High", 1, 0, 0)]
    assert_rows(segments.shares_by_price_segment(profile), expected)
    level_shares_df = segments.shares_by_level(profile, "num_categories", min_users=3)
    assert_rows(level_shares_df, [(1, 2, 0.5, 1, False), (2, 3, 1 / 3, 0, True)])
    session_lengths_df = create_small_table(
        spark,
        enumerate([2.5, 1.0, 4.0, math.inf, -1.0], 1),
        "user_id long, avg_session_len double",
    )
    assert_rows(
        segments.shares_by_session_length(profile, session_lengths_df),
        [(0, 1, 1, 1), (2, 2, 0.5, 3.25)],
    )


def test_classification_report_and_regression_metrics(scores):
    assert_rows(
        metrics.build_classification_report(scores, by=()),
        [
            ("0", 1 / 2, 1 / 3, 0.4, 3),
            ("1", 1 / 3, 1 / 2, 0.4, 2),
            ("macro avg", 5 / 12, 5 / 12, 0.4, 5),
            ("weighted avg", 13 / 30, 0.4, 0.4, 5),
        ],
    )
    assert_rows(
        metrics.compute_regression_metrics(scores, by=()),
        [(5, math.sqrt(0.204), 0.4, 0.15)],
    )
