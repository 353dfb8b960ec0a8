import math

import numpy as np
import pandas as pd
import pytest
from aislewise.operators.distributions import (
    box_plot_stats,
    histogram,
    letter_values,
    summarize_missing_values,
)
from aislewise.operators.small_tables import create_small_table
from tests.support import rows


def column(spark, values):
    return create_small_table(spark, [(value,) for value in values], "x double")


def test_box_plot_stats_without_grouping(spark):
    stats_df = box_plot_stats(column(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100, None]), "x")
    assert rows(stats_df) == [(9, 3.0, 5.0, 7.0, 1.0, 8.0, 1)]


def test_letter_value_depth_depends_on_row_count(spark):
    result_df = letter_values(spark.range(65), "id").select(
        "depth", "lower_value", "median", "upper_value"
    )
    assert rows(result_df) == [
        (1, 16.0, 32.0, 48.0),
        (2, 8.0, 32.0, 56.0),
        (3, 4.0, 32.0, 60.0),
    ]


def test_histogram_includes_rightmost_edge_and_empty_bins(spark):
    bins_df = histogram(column(spark, [0, 0.5, 3, None, math.nan]), "x", 3)
    assert rows(bins_df) == [(0, 0.0, 1.0, 2), (1, 1.0, 2.0, 0), (2, 2.0, 3.0, 1)]


def test_histogram_ignores_values_outside_limits(spark):
    bins_df = histogram(column(spark, [-1, 0, 1, 2]), "x", 2, limits=(0.0, 1.0))
    assert rows(bins_df) == [(0, 0.0, 0.5, 1), (1, 0.5, 1.0, 1)]


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = create_small_table(
        spark,
        [("", math.nan), ("NaN", None), (None, 1.0), ("a", 2.0)],
        "`odd.name` string, x double",
    )
    assert rows(summarize_missing_values(df)) == [
        ("odd.name", 1, 0.25, 2),
        ("x", 2, 0.5, 1),
    ]
