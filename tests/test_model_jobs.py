"""Test model jobs on sample and edge-case data, using local reference implementations or holdout performance."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from aislewise.plans.backtest import backtest
from aislewise.plans.selection import select_features
from aislewise.preparation.feature_sets import (
    BASELINE_FEATURES,
    CANDIDATE_FEATURES,
    WIDE_FEATURES,
)
from aislewise.queries import models
from aislewise.queries.inputs import user_table_paths
from aislewise.queries.shared_sql import (
    IS_COMPLETE,
    MODELLING_USERS,
    PARSED,
    PARSED_TIME,
)
from aislewise.sources.tables import load, table_path, write_table
from tests.support import STATEMENTS, assert_same_table, roc_auc, rows, run_sql


@pytest.fixture(params=["shop", "odd_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_train_test_split(data_dir):
    """Return the train and test users as pandas DataFrames sorted by user ID."""
    users = run_sql(f"FROM {MODELLING_USERS} ORDER BY user_id", data_dir).to_pandas()
    return users[users.split == "train"], users[users.split == "test"]


def standardize_features(pdf, train, features):
    medians = train[list(features)].median()
    imputed = train[list(features)].fillna(medians)
    stddevs = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
    return ((pdf[list(features)].fillna(medians) - imputed.mean()) / stddevs).to_numpy()


def fit_least_squares(inputs, labels):
    coefficients = np.linalg.lstsq(
        inputs - inputs.mean(axis=0), labels - labels.mean(), rcond=1e-10
    )[0]
    return coefficients, labels.mean() - inputs.mean(axis=0) @ coefficients


def test_linear_coefficients(spark, data_dir):
    train, _ = load_train_test_split(data_dir)
    coefficients, _ = fit_least_squares(
        standardize_features(train, train, WIDE_FEATURES), train.purchased
    )
    actual = models.linear_coefficients(spark, data_dir).orderBy("position").collect()
    assert {row.feature: row.coefficient for row in actual} == pytest.approx(
        dict(zip(WIDE_FEATURES, coefficients)), abs=1e-8
    )
    assert [row.abs_coefficient for row in actual] == pytest.approx(
        sorted(abs(coefficients), reverse=True), abs=1e-8
    )


def test_linear_predictions(spark, data_dir):
    train, holdout = load_train_test_split(data_dir)

    def build_design_matrix(pdf):
        categories = pdf.top_category.fillna(train.top_category.mode()[0])
        one_hot = pd.get_dummies(
            pd.Categorical(categories, train.top_category.dropna().unique())
        )
        return np.hstack([standardize_features(pdf, train, WIDE_FEATURES), one_hot])

    coefficients, intercept = fit_least_squares(
        build_design_matrix(train), train.purchased
    )
    predictions = rows(models.linear_purchase_model(spark, data_dir))
    assert [row[:2] for row in predictions] == list(
        zip(holdout.user_id, holdout.purchased)
    )
    assert [row[2] for row in predictions] == pytest.approx(
        np.clip(build_design_matrix(holdout) @ coefficients + intercept, 0, 1), abs=1e-8
    )


def test_score_new_month_scales_with_training_statistics(spark, data_dir):
    train, _ = load_train_test_split(data_dir)
    coefficients, intercept = fit_least_squares(
        standardize_features(train, train, BASELINE_FEATURES), train.purchased
    )
    new_profiles = run_sql(
        STATEMENTS["build_user_profile"] + " ORDER BY user_id", data_dir
    ).to_pandas()
    expected = np.clip(
        standardize_features(new_profiles, train, BASELINE_FEATURES) @ coefficients
        + intercept,
        0,
        1,
    )
    predictions = rows(models.score_new_month(spark, data_dir))
    assert [row[0] for row in predictions] == new_profiles.user_id.tolist()
    assert [row[1] for row in predictions] == pytest.approx(expected, abs=1e-8)


def test_l1_logistic_regression_minimizes_objective(spark, data_dir):
    train, _ = load_train_test_split(data_dir)
    inputs = np.column_stack(
        [standardize_features(train, train, CANDIDATE_FEATURES), np.ones(len(train))]
    )
    labels = train.purchased.to_numpy()
    sample_weights = 0.05 * len(labels) / (2 * np.bincount(labels)[labels])

    def objective(coefs):
        return np.abs(coefs[:-1]).sum() + sample_weights @ (
            np.logaddexp(0, inputs @ coefs) - labels * (inputs @ coefs)
        )

    reference_coefs, step_size = (
        np.zeros(inputs.shape[1]),
        4 / np.linalg.eigvalsh(inputs.T * sample_weights @ inputs)[-1],
    )
    for _ in range(8000):
        reference_coefs -= step_size * (
            inputs.T
            @ (
                sample_weights
                * (1 / (1 + np.exp(-(inputs @ reference_coefs))) - labels)
            )
        )
        reference_coefs[:-1] = np.sign(reference_coefs[:-1]) * np.maximum(
            np.abs(reference_coefs[:-1]) - step_size, 0
        )

    rows_by_feature = {
        row.feature: row
        for row in models.l1_feature_selection(spark, data_dir).collect()
    }
    fitted_coefs = np.array(
        [
            rows_by_feature[name].coefficient
            for name in (*CANDIDATE_FEATURES, "intercept")
        ]
    )
    assert objective(fitted_coefs) <= 1.0001 * objective(reference_coefs)
    assert [rows_by_feature[name].selected for name in CANDIDATE_FEATURES] == [
        value != 0 for value in reference_coefs[:-1]
    ]


def test_network_outperforms_cart_count_baseline_on_holdout(spark, shop):
    _, holdout = load_train_test_split(shop)
    predictions = rows(models.embedding_network_model(spark, shop))
    assert [row[0] for row in predictions] == holdout.user_id.tolist()
    assert roc_auc(holdout.purchased, [row[2] for row in predictions]) > roc_auc(
        holdout.purchased, holdout.total_carts
    )


def test_network_training_loss_decreases(spark, data_dir):
    train, _ = load_train_test_split(data_dir)
    epochs = rows(models.network_training_loss(spark, data_dir))
    pos_weight = (train.purchased == 0).sum() / train.purchased.sum()
    assert [row[:3] for row in epochs] == [
        (epoch, len(train), pos_weight) for epoch in range(1, 11)
    ]
    assert 0 < epochs[-1][3] < epochs[0][3]


def test_cart_feature_has_highest_forest_importance(spark, shop):
    ranked = models.forest_feature_importance(spark, shop).orderBy("position").collect()
    assert len(ranked) == 30 and "cart" in ranked[0].feature
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_constant_features_have_zero_forest_importance(spark, odd_shop):
    importances = {
        row.feature: row.importance
        for row in models.forest_feature_importance(spark, odd_shop).collect()
    }
    assert (
        importances["hour_std"]
        == importances["zero_price_ratio"]
        == min(importances.values())
        == 0
    )


def test_feature_selection_report(spark, shop, tmp_path):
    train, _ = load_train_test_split(shop)
    paths = user_table_paths(shop)
    report = select_features(
        spark, *paths, str(tmp_path), candidates=[*CANDIDATE_FEATURES, "shoe_size"]
    )
    rows_by_feature = {row.feature: row for row in report["features"].collect()}
    selected = [name for name in CANDIDATE_FEATURES if rows_by_feature[name].selected]
    assert (
        rows_by_feature["std_price"].correlated
        and not rows_by_feature["price_std"].correlated
    )
    assert all(
        (row.coefficient is None) == row.correlated for row in rows_by_feature.values()
    )
    assert all(
        (row.importance is not None) == row.selected for row in rows_by_feature.values()
    )
    assert sum(rows_by_feature[name].importance for name in selected) == pytest.approx(
        1
    )
    assert rows(report["missing_candidates"]) == [("shoe_size",)]
    assert_same_table(
        report["price_caps"], run_sql(STATEMENTS["price_cap_bounds"], shop)
    )

    matrix = report["train_matrix"].toArrow().to_pandas()
    assert (
        list(matrix)
        == report["test_matrix"].columns
        == ["user_id", "purchased", *selected]
    )
    assert len(matrix) == len(train)
    assert matrix[selected].std(ddof=0).tolist() == pytest.approx([1] * len(selected))


def matthews_correlation(actual, predicted):
    return np.corrcoef(actual, predicted)[0, 1] if 0 < predicted.mean() < 1 else 0


def spy_on(target, method_name):
    return patch.object(target, method_name, wraps=getattr(target, method_name))


def build_labeled_snapshot(data_dir, cutoff):
    """Build user profiles from events before `cutoff`, labelled by purchases in the seven days starting on it."""
    history_sql = f"(FROM raw_events WHERE {PARSED_TIME} < DATE '{cutoff}')"
    users = run_sql(
        STATEMENTS["build_user_profile"].replace("raw_events", history_sql)
        + " ORDER BY user_id",
        data_dir,
    )
    purchase_filter = f"event_type = 'purchase' AND event_time >= DATE '{cutoff}' AND event_time < DATE '{cutoff}' + 7"
    buyer_ids = run_sql(
        f"SELECT user_id FROM {PARSED} WHERE {IS_COMPLETE} AND {purchase_filter}",
        data_dir,
    )["user_id"]
    return users.to_pandas().assign(
        purchased=lambda pdf: pdf.user_id.isin(buyer_ids.to_pylist()).astype(int)
    )


def test_backtest_scores_each_week_with_model_trained_on_previous_week(spark, shop):
    predictions_by_cutoff = (
        models.purchase_window_backtest(spark, shop)
        .toArrow()
        .to_pandas()
        .sort_values("user_id")
        .groupby("cutoff")
    )
    assert [cutoff.day for cutoff in predictions_by_cutoff.groups] == [11, 18, 25]
    for cutoff, predictions in predictions_by_cutoff:
        train = build_labeled_snapshot(shop, cutoff - timedelta(days=7))
        users = build_labeled_snapshot(shop, cutoff)
        coefficients, intercept = fit_least_squares(
            standardize_features(train, train, BASELINE_FEATURES), train.purchased
        )
        expected = np.clip(
            standardize_features(users, train, BASELINE_FEATURES) @ coefficients
            + intercept,
            0,
            1,
        )
        assert list(zip(predictions.user_id, predictions.actual)) == list(
            zip(users.user_id, users.purchased)
        )
        assert predictions.pred_score.tolist() == pytest.approx(expected, abs=1e-8)


def test_backtest_skips_cutoff_without_training_data(spark, odd_shop, tmp_path):
    report = backtest(
        spark,
        table_path(odd_shop, "raw_events"),
        str(tmp_path),
        [date(2025, 3, 9)],
        window_days=2,
    )
    assert report["predictions"].isEmpty() and report["metrics"].isEmpty()
