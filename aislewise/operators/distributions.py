"""Summary statistics for value distributions."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from aislewise.functions.numeric import is_finite, nan_to_null
from aislewise.functions.text import quote_identifier
from aislewise.operators.moments import column_moments
from aislewise.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from aislewise.operators.reshape import fill_missing_indices
from aislewise.operators.skew import LookupTable
from aislewise.operators.small_tables import create_ranked_table, create_small_table

# A value must be outside a Tukey fence by more than floating-point error to count as an outlier.
_FENCE_TOLERANCE = 1e-9
_SUMMARY_SCHEMA = (
    "column_name string, value_count bigint, mean double, std double, "
    "minimum double, q1 double, median double, q3 double, maximum double"
)


def value_distribution(df: DataFrame, column: str, count: str = "rows") -> DataFrame:
    """Return each distinct value, including null, with its row `count` and its `share` of all rows."""
    counts = df.groupBy(column).agg(F.count("*").alias(count))
    return counts.withColumn("share", col(count) / counts.agg(F.sum(count)).scalar())


def share_within_group(column: str, by: Sequence[str]) -> Column:
    """Return `column` divided by its group total, or null if the total is 0. Intended for pre-aggregated tables."""
    return try_divide(col(column), F.sum(column).over(Window.partitionBy(*by)))


def missing_value_predicates(df: DataFrame) -> dict[str, str]:
    """Return a SQL predicate per column that matches missing values: null, or NaN in a floating-point column."""
    return {
        name: f"{quote_identifier(name)} IS NULL"
        + (
            f" OR isnan({quote_identifier(name)})"
            if data_type in ("float", "double")
            else ""
        )
        for name, data_type in df.dtypes
    }


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and share of missing values per column; the column with the most is at `position` 1."""
    predicates = missing_value_predicates(df)
    total, *counts = df.selectExpr(
        "count(*)", *[f"count_if({predicate})" for predicate in predicates.values()]
    ).first()
    return build_missing_values_table(
        df.sparkSession, dict(zip(predicates, counts)), total
    )


def build_missing_values_table(
    spark: SparkSession, counts: Mapping[str, int], total: int
) -> DataFrame:
    """Build the `summarize_missing_values` table from counts already computed in another scan."""
    rows = [
        (name, count, count / total if total else None)
        for name, count in counts.items()
    ]
    return create_ranked_table(
        spark, rows, "column_name string, missing bigint, missing_share double"
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    quantiles = column_quantiles(df, columns, (0, *QUARTILES, 1))
    rows = [
        (
            name,
            moments.present,
            moments.mean,
            moments.sample_std,
            *quantiles.get(name, [None] * 5),
        )
        for name, moments in column_moments(df, columns).items()
    ]
    return create_small_table(df.sparkSession, rows, _SUMMARY_SCHEMA)


def box_plot_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group.

    Whiskers extend to the most extreme values within `iqr_multiplier` interquartile ranges of the box.
    """
    quartiles = exact_quantiles(df, column, QUARTILES, by).selectExpr(
        *by, "quantiles[0] AS q1", "quantiles[1] AS median", "quantiles[2] AS q3"
    )
    value = nan_to_null(col(column))
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1) + _FENCE_TOLERANCE
    is_inlier = value.between(q1 - margin, q3 + margin)
    return (
        LookupTable(quartiles, by)
        .attach_to(df.select(*by, column).filter(value.isNotNull()))
        .groupBy(*by, "q1", "median", "q3")
        .agg(
            F.count("*").alias("value_count"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
        .select(
            *by,
            "value_count",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def letter_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute nested quantile pairs at 1/4, 1/8, ... per group, to a depth of `floor(log2 n) - 3` for n values."""
    max_depth = max(1, df.count().bit_length() - 4)
    tails = [Fraction(1, 2 ** (depth + 1)) for depth in range(1, max_depth + 1)]
    quantiles = exact_quantiles(
        df, column, [0.5, *tails, *[1 - tail for tail in tails]], by
    )
    depths = expr("sequence(1, greatest(1, length(bin(value_count)) - 4))")
    return quantiles.withColumn("depth", explode(depths)).selectExpr(
        *by,
        "depth",
        "value_count",
        "pow(2, -depth - 1) AS tail_share",
        "quantiles[depth] AS lower_value",
        "quantiles[0] AS median",
        f"quantiles[{max_depth} + depth] AS upper_value",
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    limits: tuple[float, float] | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count `rows` in equal-width bins per group, including empty bins. The last bin includes its upper edge.

    If `limits` is given, the bins span that range and values outside it are ignored. Otherwise they span the group's
    range, padded by 0.5 on each side if all values are equal. `counts` adds a column per condition with the number of
    matching rows.
    """
    value = col(column)
    low = col("_low")
    high = col("_high")
    if limits:
        with_bounds = df.filter(value.between(*limits)).withColumns(
            {"_low": lit(limits[0]), "_high": lit(limits[1])}
        )
    else:
        finite = df.filter(is_finite(value))
        padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
        bounds = finite.groupBy(*by).agg(
            (F.min(value) - padding).alias("_low"),
            (F.max(value) + padding).alias("_high"),
        )
        with_bounds = LookupTable(bounds, by).attach_to(finite)
    bin_id = least(floor((value - low) / (high - low) * bins), lit(bins - 1)).cast(
        "int"
    )
    counts = counts or {}
    bin_counts = with_bounds.groupBy(*by, "_low", "_high", bin_id.alias("bin_id")).agg(
        F.count("*").alias("rows"),
        *[count_if(condition).alias(name) for name, condition in counts.items()],
    )
    return fill_missing_indices(
        bin_counts, [*by, "_low", "_high"], "bin_id", bins
    ).select(
        *by,
        "bin_id",
        (low + col("bin_id") * (high - low) / bins).alias("lower_edge"),
        (low + (col("bin_id") + 1) * (high - low) / bins).alias("upper_edge"),
        "rows",
        *counts,
    )
