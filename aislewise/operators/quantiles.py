"""Exact, linearly interpolated quantiles, computed without loading a group's values into memory."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    struct,
    transform,
    when,
)

from aislewise.functions.numeric import nan_to_null
from aislewise.operators.ordering import with_running_totals
from aislewise.operators.reshape import melt_by_index
from aislewise.operators.skew import LookupTable
from aislewise.session import get_heavy_key_threshold

Probabilities = Sequence[float | Fraction]

QUARTILES = (0.25, 0.5, 0.75)

# Log-scale buckets, about 1% wide and numbered in value order. Doubles lie between 2^-1074 and 2^1024 in
# magnitude, which bounds the number of buckets for any input.
_BUCKET_EXPR = "CASE WHEN value = 0 THEN 0 ELSE int(signum(value) * (least(log2(abs(value)), 1025) + 1076) * 64) END"


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Probabilities, by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count` and a `quantiles` array for each group that has values. Nulls and NaNs are ignored.

    Intended for a few large groups. The first scan counts values in narrow buckets to find the buckets that contain
    the target ranks; a second scan ranks the distinct values in those buckets only.
    """
    values = (
        df.select(*by, nan_to_null(col(column).cast("double")).alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("cell", expr(_BUCKET_EXPR))
    )
    target_ranks = _quantile_ranks_sql(probabilities)
    contains_target_rank = f"exists({target_ranks}, p -> ceil(p) >= first_rank AND floor(p) < first_rank + copies)"

    bucket_counts = values.groupBy(*by, "cell").agg(
        count("*").alias("copies"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    buckets = with_running_totals(
        bucket_counts, by, ["cell"], ["copies"], spread=False
    ).selectExpr(
        *bucket_counts.columns,
        "copies_running - copies AS first_rank",
        "copies_total AS value_count",
    )
    # At most two values per probability pass the filter, which bounds the size of the collected list.
    neighbours = (
        _rank_values(
            values, LookupTable(buckets.filter(contains_target_rank), [*by, "cell"])
        )
        .filter(contains_target_rank)
        .groupBy(*by, "value_count")
        .agg(collect_list(struct("first_rank", "value")).alias("neighbours"))
    )
    return neighbours.select(
        *by,
        "value_count",
        transform(expr(target_ranks), _interpolate).alias("quantiles"),
    )


def _rank_values(values: DataFrame, buckets: LookupTable) -> DataFrame:
    """Return the distinct values in `buckets`, each with its frequency (`copies`) and lowest rank (`first_rank`)."""
    max_mixed_bucket_size = (
        buckets.table.filter("lowest < highest").agg(F.max("copies")).first()[0]
    )
    if max_mixed_bucket_size is None:
        return buckets.table.withColumnRenamed("lowest", "value")
    value_counts = (
        buckets.attach_to(values, "inner")
        .groupBy(*buckets.keys, "first_rank", "value_count", "value")
        .agg(count("*").alias("copies"))
    )
    is_skewed = max_mixed_bucket_size > get_heavy_key_threshold(values.sparkSession)
    ranked = with_running_totals(
        value_counts, buckets.keys, ["value"], ["copies"], spread=is_skewed
    )
    return ranked.withColumn("first_rank", expr("first_rank + copies_running - copies"))


def _quantile_ranks_sql(probabilities: Probabilities) -> str:
    """Build SQL for the zero-based ranks. Dividing last keeps integer ranks exact, unlike floating-point 0.28 * 25."""
    fractions = [Fraction(str(probability)) for probability in probabilities]
    return (
        "array("
        + ", ".join(
            f"{p.numerator}D * (value_count - 1) / {p.denominator}D" for p in fractions
        )
        + ")"
    )


def _interpolate(position: Column) -> Column:
    def value_at(rank: Column) -> Column:
        return array_max(
            F.filter("neighbours", lambda entry: entry["first_rank"] <= rank)
        )["value"]

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - floor(position))
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Probabilities
) -> dict[str, list[float]]:
    """Return the quantiles of each column as Python floats. Columns with no values are omitted."""
    rows = exact_quantiles(
        melt_by_index(df, columns), "value", probabilities, by=["index"]
    ).collect()
    return {columns[index]: quantiles for index, _, quantiles in sorted(rows)}


def summarize_per_key(
    df: DataFrame,
    key: str,
    value: Column,
    *,
    spread: bool,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `rows` and the `mean`, `minimum`, `maximum`, sample `std` and exact `median` of `value` per key.

    Intended for high-cardinality keys. Rows are pre-aggregated by value, so only a key's distinct values are ranked;
    pass `spread=True` if even those may be too many for one task. Keys with only null values are kept, with null
    statistics. `counts` adds a column per condition with the number of matching rows.
    """
    counts = counts or {}
    value_counts = df.groupBy(key, value.alias("value")).agg(
        count("*").alias("rows"),
        *[count_if(condition).alias(name) for name, condition in counts.items()],
    )
    weighted = value_counts.selectExpr(
        "*",
        "if(value IS NULL, 0, rows) AS n",
        "ifnull(double(value) * rows, 0) AS mass",
    )
    ranked = with_running_totals(
        weighted, [key], ["value"], ["n", "mass"], spread=spread
    )
    sum_of_squares = "sum(n * pow(value - try_divide(mass_total, n_total), 2))"
    lower_median = "min(if(2 * n_running >= n_total, value, NULL))"
    upper_median = "min(if(2 * n_running > n_total, value, NULL))"
    return ranked.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in ("rows", *counts)],
        expr("try_divide(sum(mass), sum(n)) AS mean"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr(
            f"sqrt(try_divide(if(min(value) = max(value), 0, {sum_of_squares}), sum(n) - 1)) AS std"
        ),
        expr(f"({lower_median} + {upper_median}) / 2 AS median"),
    )
