"""Numeric expressions that never raise, with ANSI mode on or off."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    lit,
    nanvl,
    stddev_samp,
    try_divide,
    when,
)

RATIO_EPSILON = 1e-6


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return a predicate matching finite values. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def eps_ratio(
    numerator: Column, denominator: Column, epsilon: float = RATIO_EPSILON
) -> Column:
    """Divide counts, adding `epsilon` to the denominator to avoid division by zero. By default, 1 / 0 gives 1e6."""
    return numerator / (denominator + epsilon)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp values to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation aggregate: exactly 0 for constant input, null for fewer than two values."""
    return stddev_samp(value) * flag(F.min(value) < F.max(value))


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's (a, b] bin, or null if out of range. The lowest edge is inclusive."""
    bin_id = when(value < edges[0], lit(None).cast("int"))
    for index, upper in enumerate(edges[1:]):
        bin_id = bin_id.when(value <= upper, index)
    return bin_id
