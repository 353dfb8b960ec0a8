"""Cap, impute and scale numeric features using statistics fitted on the training set."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from aislewise.functions.numeric import clip, nan_to_null
from aislewise.functions.text import quote_identifier, sql_double
from aislewise.operators.moments import Moments, column_moments
from aislewise.operators.quantiles import column_quantiles
from aislewise.operators.small_tables import create_small_table


@dataclass(frozen=True)
class Caps:
    """Per-column lower and upper bounds for capping outliers."""

    bounds: dict[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        lower: float = 0.01,
        upper: float = 0.99,
    ) -> "Caps":
        """Fit bounds at the exact `lower` and `upper` quantiles. Columns with no values get no bounds."""
        return cls(
            column_quantiles(train_df, columns, (lower, upper)) if columns else {}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip values to the fitted bounds, preserving missing values."""
        return df.withColumns(
            {
                name: clip(nan_to_null(col(name)), *bounds)
                for name, bounds in self.bounds.items()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the bounds as a DataFrame with one row per feature."""
        rows = [(name, *bounds) for name, bounds in self.bounds.items()]
        return create_small_table(
            spark, rows, "feature string, lower_bound double, upper_bound double"
        )


@dataclass(frozen=True)
class Scaler:
    """Per-column fill values, means and standard deviations for imputing and standardising features."""

    columns: Sequence[str]
    fills: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        fill: Literal["median", "mean"] = "median",
    ) -> "Scaler":
        """Fit the scaler with the `fill` imputation strategy. Constant or empty columns get a standard deviation of 1.

        `median` imputes the exact median, then computes the mean and population standard deviation after imputation.
        `mean` uses the mean and sample standard deviation of the non-missing values, so missing values scale to 0.
        """
        if not columns:
            return cls((), (), (), ())
        medians = column_quantiles(train_df, columns, [0.5]) if fill == "median" else {}
        stats = [
            (
                _imputed_stats(medians[name][0], moments)
                if name in medians
                else _mean_imputed_stats(moments)
            )
            for name, moments in column_moments(train_df, columns).items()
        ]
        return cls(tuple(columns), *zip(*stats))

    def restricted_to(self, columns: Sequence[str]) -> "Scaler":
        """Return a scaler for a subset of the columns, reusing the fitted statistics."""
        indices = [self.columns.index(name) for name in columns]
        stats = [
            tuple(values[i] for i in indices)
            for values in (self.fills, self.means, self.deviations)
        ]
        return Scaler(tuple(columns), *stats)

    def scaled_columns(self) -> list[Column]:
        """Return expressions that impute and standardise each feature, preserving its column name."""
        return [
            expr(
                f"(ifnull(nanvl(double({quote_identifier(name)}), NULL), {sql_double(fill)}) - {sql_double(mean)})"
                f" / {sql_double(std)} AS {quote_identifier(name)}"
            )
            for name, fill, mean, std in zip(
                self.columns, self.fills, self.means, self.deviations
            )
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        rows = zip(self.columns, self.fills, self.means, self.deviations)
        return create_small_table(
            spark,
            rows,
            "feature string, fill_value double, mean double, deviation double",
        )


def _imputed_stats(fill: float, moments: Moments) -> tuple[float, float, float]:
    """Return (fill, mean, std) after imputation by pooling the observed values with a zero-variance imputed sample."""
    row_count, non_null_count, mean, sum_sq_dev = moments
    missing_fraction = (row_count - non_null_count) / row_count
    pooled_sum_sq_dev = (
        sum_sq_dev + non_null_count * missing_fraction * (fill - mean) ** 2
    )
    return (
        fill,
        mean + missing_fraction * (fill - mean),
        math.sqrt(pooled_sum_sq_dev / row_count) or 1.0,
    )


def _mean_imputed_stats(moments: Moments) -> tuple[float, float, float]:
    mean = moments.mean or 0.0
    return mean, mean, moments.sample_std or 1.0
