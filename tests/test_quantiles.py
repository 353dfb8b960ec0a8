import math
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from aislewise.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    summarize_per_key,
)
from aislewise.operators.small_tables import create_small_table

PROBABILITIES = (0, 0.01, 0.25, 0.5, Fraction(2, 3), 0.99, 1)


def generate_samples():
    rng = np.random.default_rng(5)
    return {
        "long tail": rng.lognormal(0, 4, 700),
        "both signs": rng.normal(0, 1, 301),
        "all in one cell": 1 + rng.random(900) * 1e-9,
        "mostly one value": np.where(rng.random(500) < 0.9, 0.0, rng.random(500)),
        "extremes": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300]),
        "powers of two": np.array(
            [2.0**power for power in range(-5, 6)] + [np.nextafter(1, 0)]
        ),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


def make_samples_table(session):
    values = [
        (name, float(x)) for name, sample in generate_samples().items() for x in sample
    ]
    return create_small_table(
        session, [*values, ("single", None), ("nothing", None)], "name string, x double"
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_exact_quantiles_match_numpy(request, session):
    df = make_samples_table(request.getfixturevalue(session))
    result = {
        row.name: row
        for row in exact_quantiles(df, "x", PROBABILITIES, by=["name"]).collect()
    }
    assert result.keys() == generate_samples().keys()
    for name, sample in generate_samples().items():
        assert result[name].value_count == len(sample)
        expected = np.quantile(sample, [float(p) for p in PROBABILITIES])
        assert result[name].quantiles == pytest.approx(
            expected, rel=1e-12, abs=1e-320
        ), name


def test_integer_rank_returns_value_without_interpolation(spark):
    assert column_quantiles(spark.range(26), ["id"], [0.28]) == {"id": [7.0]}


def test_quantiles_ignore_nan_and_include_infinity(spark):
    df = create_small_table(
        spark,
        [(1.0, None), (math.nan, math.nan), (3.0, None), (math.inf, None)],
        "a double, b double",
    )
    assert column_quantiles(df, ["a", "b"], [0.5, 1]) == {"a": [3.0, math.inf]}


@pytest.mark.parametrize("spread", [False, True])
def test_summary_statistics_per_key(large, spread):
    df = make_samples_table(large).filter("name != 'extremes'")
    result = {
        row.name: row
        for row in summarize_per_key(df, "name", col("x"), spread=spread).collect()
    }
    assert result.pop("nothing").median is None
    for name, row in result.items():
        sample = generate_samples()[name].tolist()
        assert (row.minimum, row.maximum) == (min(sample), max(sample))
        assert (row.mean, row.median) == pytest.approx(
            (statistics.mean(sample), statistics.median(sample)), rel=1e-12
        )
        assert row.std == (
            pytest.approx(statistics.stdev(sample), abs=0, rel=1e-6)
            if len(sample) > 1
            else None
        )
