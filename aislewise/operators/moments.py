"""Mean and variance statistics for many columns in a single scan."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from aislewise.operators.reshape import melt_by_index


class Moments(NamedTuple):
    """A column's row count, non-missing count, mean and sum of squared deviations from the mean."""

    rows: int
    present: int
    mean: float | None
    scatter: float | None

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return (self.scatter / (self.present - 1)) ** 0.5 if self.present > 1 else None


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column. Results for constant columns are exact, with no floating-point error."""
    column_stats = (
        melt_by_index(df, columns)
        .groupBy("index")
        .agg(
            count("*"),
            count("value"),
            expr("if(min(value) = max(value), min(value), avg(value))"),
            expr("if(min(value) = max(value), 0, var_pop(value) * count(value))"),
        )
    )
    moments_by_index = {
        index: Moments(*stats) for index, *stats in column_stats.collect()
    }
    return {
        name: moments_by_index.get(index, Moments(0, 0, None, None))
        for index, name in enumerate(columns)
    }
