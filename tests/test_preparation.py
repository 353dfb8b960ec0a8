import hashlib
import logging
import math

import pytest
from pyspark.sql.functions import col, lit

from aislewise.errors import MissingColumnsError
from aislewise.operators.small_tables import create_small_table
from aislewise.plans.user_tables import split_profile
from aislewise.preparation.encoding import Vocabulary
from aislewise.preparation.feature_sets import (
    CATEGORY,
    WIDE_FEATURES,
    build_model_table,
)
from aislewise.preparation.scaling import Caps, Scaler
from aislewise.preparation.split import ClassCounts, assign_split, filter_test_users
from aislewise.sources.tables import load, write_table
from tests.support import rows


def sample_by_hash(ids, count, seed=42):
    return sorted(
        ids, key=lambda user_id: hashlib.md5(f"{seed}:{user_id}".encode()).hexdigest()
    )[:count]


def make_users(session, num_users):
    return session.range(num_users).selectExpr(
        "id AS user_id", "int(id % 8 = 0) AS purchased"
    )


def test_split_is_exact_when_hash_prefixes_collide(large):
    num_users = 700_003
    buyers = range(0, num_users, 8)
    non_buyers = [user_id for user_id in range(num_users) if user_id % 8]
    expected = sample_by_hash(buyers, round(len(buyers) / 5)) + sample_by_hash(
        non_buyers, round(len(non_buyers) / 5)
    )
    actual = (
        filter_test_users(assign_split(make_users(large, num_users)))
        .toArrow()["user_id"]
        .to_pylist()
    )
    assert sorted(actual) == sorted(expected)


def test_split_without_stratification(spark):
    users_df = assign_split(
        make_users(spark, 50), test_share=0.3, seed=7, stratify=False
    )
    assert [row[0] for row in rows(filter_test_users(users_df))] == sorted(
        sample_by_hash(range(50), 15, seed=7)
    )


def test_class_too_small_to_split_is_assigned_to_train(spark):
    assert rows(
        assign_split(make_users(spark, 9)).groupBy("purchased", "split").count()
    ) == [
        (0, "test", 1),
        (0, "train", 6),
        (1, "train", 2),
    ]


def test_split_job_reads_csv_ignores_missing_drop_columns_and_logs_summary(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "aislewise")
    write_table(
        make_users(spark, 40).withColumn("cart_rate", lit(3.0)), f"{tmp_path}/users.csv"
    )
    users_df = split_profile(
        spark, f"{tmp_path}/users.csv", f"{tmp_path}/split.csv", drop=["not_there"]
    )
    assert rows(users_df.groupBy("split", "cart_rate").count()) == [
        ("test", 1.0, 8),
        ("train", 1.0, 32),
    ]
    assert "train: 32 users, 1 features, buyer share 0.125" in caplog.text


def test_binary_label_and_join_key_are_required(spark):
    users_df = make_users(spark, 3)
    with pytest.raises(MissingColumnsError, match="purchased"):
        assign_split(users_df.drop("purchased"))
    with pytest.raises(MissingColumnsError, match="behaviour table.*user_id"):
        build_model_table(users_df, users_df.drop("user_id"))
    for func in (assign_split, ClassCounts.of):
        with pytest.raises(ValueError, match="other than 0 and 1"):
            func(users_df.withColumn("purchased", col("user_id")))


def test_model_table_excludes_target_leakage_and_duplicate_columns(spark, shop):
    model_df = build_model_table(
        load(spark, shop, "profile_archive"), load(spark, shop, "behavior_archive")
    )
    assert sorted(model_df.columns) == sorted(
        ["user_id", "purchased", *WIDE_FEATURES, CATEGORY]
    )


@pytest.fixture
def gappy(spark):
    values = [
        (1.0, 0.1, None),
        (2.0, 0.1, None),
        (9.0, 0.1, None),
        (None, None, None),
        (math.nan, 0.1, None),
    ]
    return create_small_table(spark, values, "x double, constant double, empty double")


def test_median_imputation_fits_scaler_on_imputed_values(gappy):
    scaler = Scaler.fit(gappy, gappy.columns)
    assert (scaler.fills, scaler.means) == (
        (2.0, 0.1, 0.0),
        pytest.approx((3.2, 0.1, 0.0)),
    )
    assert scaler.deviations == pytest.approx((math.sqrt(8.56), 1.0, 1.0))
    assert {row[1:] for row in gappy.select(scaler.scaled_columns()).collect()} == {
        (0.0, 0.0)
    }


def test_mean_imputation_scales_by_sample_stddev(gappy):
    scaled_df = gappy.select(Scaler.fit(gappy, ["x"], fill="mean").scaled_columns())
    assert [row.x * math.sqrt(19) for row in scaled_df.collect()] == pytest.approx(
        [-3, -2, 5, 0, 0]
    )


def test_caps_skip_missing_values_and_all_null_columns(gappy):
    caps = Caps.fit(gappy, ["x", "empty"], 0.25, 0.75)
    assert caps.bounds == {"x": [1.5, 5.5]}
    assert [row.x for row in caps.apply(gappy).collect()] == [1.5, 2.0, 5.5, None, None]


def test_unseen_and_missing_categories(spark):
    train_df = create_small_table(
        spark, enumerate(["z", None, "b", "z", "b", "a"]), "user_id int, kind string"
    )
    test_df = create_small_table(
        spark, enumerate(["z", None, "unseen"]), "user_id int, kind string"
    )
    assert rows(Vocabulary.fit(train_df, "kind").entries) == [
        ("a", 5, 0),
        ("b", 2, 1),
        ("unknown", 1, 2),
        ("z", 0, 3),
    ]
    mode_vocabulary = Vocabulary.fit(train_df, "kind", fill="mode")
    assert rows(
        mode_vocabulary.encode(test_df).withColumn("one_hot", mode_vocabulary.one_hot())
    ) == [
        (0, "z", 2, 1, [0, 0, 1]),
        (1, "b", 1, 2, [0, 1, 0]),
        (2, "unseen", -1, 0, [0, 0, 0]),
    ]
