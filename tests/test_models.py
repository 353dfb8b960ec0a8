"""Test the models on a small synthetic dataset with a known labelling rule."""

import cProfile
import pstats

import numpy as np
import pytest

from aislewise.evaluation.metrics import evaluate
from aislewise.models.selection import find_correlated_features
from aislewise.operators.small_tables import create_small_table
from aislewise.preparation.feature_sets import FeatureSet
from tests.support import rows

FEATURES = FeatureSet("planted", ("signal", "noise", "constant"), ("kind", "region"))


@pytest.fixture(scope="module")
def users(spark):
    """Generate users who purchase if `signal` is high or `kind` is "keen". Includes nulls and a test-only category."""
    rng = np.random.default_rng(0)
    records = []
    for user_id in range(2500):
        signal = rng.normal()
        kind = rng.choice(["keen", "a", "b", None], p=[0.08, 0.5, 0.4, 0.02])
        noise = None if user_id % 11 == 0 else rng.normal()
        split = "test" if user_id % 5 == 0 else "train"
        records.append(
            (
                user_id,
                split,
                int(signal > 1.4 or kind == "keen"),
                signal,
                noise,
                0.1,
                kind,
                "NESW"[user_id % 4],
            )
        )
    records.append((-1, "test", 0, None, None, None, "unseen", None))
    numeric_fields = "purchased int, signal double, noise double, constant double"
    return create_small_table(
        spark,
        records,
        f"user_id long, split string, {numeric_fields}, kind string, region string",
    )


def test_drops_feature_correlated_with_already_dropped_feature(spark):
    x, y = np.random.default_rng(2).normal(size=(2, 2000))
    df = create_small_table(
        spark, zip(x, x + 0.27 * y, x + 0.58 * y), "a double, b double, c double"
    )
    assert rows(find_correlated_features(df, ["a", "c"]).select("dropped")) == [
        (False,),
        (False,),
    ]
    assert rows(
        find_correlated_features(df, df.columns).select("feature", "dropped")
    ) == [
        ("a", False),
        ("b", True),
        ("c", True),
    ]
