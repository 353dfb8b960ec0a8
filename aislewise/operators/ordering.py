"""Row numbers, running totals and lags over groups of any size.

A window function processes each group in a single task. If a group may be large, pass `spread=True`: the table is then
sorted into range partitions of similar size, the window runs within each partition, and a few rows per partition carry
the state of groups that span a partition boundary. The result is the same either way.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from aislewise.functions.numeric import flag
from aislewise.functions.text import seeded_hash
from aislewise.operators.joins import null_safe_join
from aislewise.workspace import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_SORT_ID = "_sort_id"
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, assigning row ids that increase in sort order and are consecutive within a partition.

    Partition boundaries come from sampling, so the result is materialized to keep them the same for every consumer.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _SORT_ID: monotonically_increasing_id(),
            }
        )
    )


def _repartition_by_partition_id(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), _PARTITION_ID
    )


def with_row_number(
    df: DataFrame, order: Order, name: str, total: str | None = None
) -> DataFrame:
    """Sort a table of any size and number its rows from 1. `total` names an optional column for the row count."""
    sorted_df = _sort_into_partitions(df, order)
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID).agg(F.min(_SORT_ID), count("*")).collect()
    )
    cumulative_counts = [
        0,
        *accumulate(row_count for _, _, row_count in partition_stats),
    ]
    offsets = [0] * max(sorted_df.rdd.getNumPartitions(), 1)
    for (partition_id, first_id, _), preceding_rows in zip(
        partition_stats, cumulative_counts
    ):
        offsets[partition_id] = preceding_rows + 1 - first_id
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_PARTITION_ID}]"
    )
    numbered = sorted_df.withColumn(name, col(_SORT_ID) + offset).drop(
        _PARTITION_ID, _SORT_ID
    )
    return (
        numbered.withColumn(total, lit(cumulative_counts[-1]).cast("bigint"))
        if total
        else numbered
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    weights: Sequence[str],
    *,
    spread: bool,
) -> DataFrame:
    """For each non-null weight column `w`, add its running total `w_running` and its group total `w_total`.

    `order` must be unique within each group.
    """
    if not spread:
        return _with_window_totals(df, by, order, weights)
    sorted_df = _sort_into_partitions(df, [*by, *order])
    partition_keys = [_PARTITION_ID, *by]
    local_totals = _with_window_totals(
        _repartition_by_partition_id(sorted_df), partition_keys, [_SORT_ID], weights
    )

    partition_sums = sorted_df.groupBy(*partition_keys).agg(
        lit(1).alias("_parts"), *[F.sum(w).alias(w) for w in weights]
    )
    # Only a partition's first and last groups can span its boundaries, so at most two rows per partition are broadcast.
    boundary_groups = _with_window_totals(
        partition_sums, by, [_PARTITION_ID], ["_parts", *weights]
    ).filter("_parts_total > 1")
    boundary_totals = boundary_groups.selectExpr(
        *partition_keys,
        *[f"{w}_running - {w} AS _{w}_before" for w in weights],
        *[f"{w}_total AS _{w}_overall" for w in weights],
    )
    return null_safe_join(
        local_totals, broadcast(boundary_totals), partition_keys, "left"
    ).select(
        *df.columns,
        *[
            expr(f"{w}_running + ifnull(_{w}_before, 0) AS {w}_running")
            for w in weights
        ],
        *[expr(f"ifnull(_{w}_overall, {w}_total) AS {w}_total") for w in weights],
    )


def _with_window_totals(
    df: DataFrame, by: Sequence[str], order: Order, weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[F.sum(w).over(running_window).alias(f"{w}_running") for w in weights],
        *[F.sum(w).over(full_window).alias(f"{w}_total") for w in weights],
    )


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    column: str,
    name: str,
    *,
    spread: bool,
) -> DataFrame:
    """Add `name`, the value of `column` in the group's previous row, or null for its first row."""
    if not spread:
        return df.withColumn(
            name, lag(column).over(Window.partitionBy(*by).orderBy(*order))
        )
    sorted_df = _sort_into_partitions(df, [*by, *order])
    partition_keys = [_PARTITION_ID, *by]
    local_window = Window.partitionBy(*partition_keys).orderBy(_SORT_ID)
    local_lags = _repartition_by_partition_id(sorted_df).withColumns(
        {
            "_previous": lag(column).over(local_window),
            "_opens_slice": F.row_number().over(local_window) == 1,
        }
    )

    boundary_window = Window.partitionBy(*by).orderBy(_PARTITION_ID)
    last_values = sorted_df.groupBy(*partition_keys).agg(
        max_by(column, _SORT_ID).alias("_last")
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    boundary_lags = last_values.select(
        *partition_keys, lag("_last").over(boundary_window).alias("_carried")
    ).filter("_carried IS NOT NULL")
    previous = when(col("_opens_slice"), col("_carried")).otherwise(col("_previous"))
    return null_safe_join(
        local_lags, broadcast(boundary_lags), partition_keys, "left"
    ).select(*df.columns, previous.alias(name))


def count_order_violations(df: DataFrame, position: str, value: Column) -> DataFrame:
    """Count rows whose value is less than the previous row's, ordered by the integer column `position`.

    Returns a single row with the count in `descents`. Rows are compared within buckets of 65,536 positions, in one
    shuffle. Each bucket is reduced to its first and last value, and the process repeats on those until all 64 bits of
    the position are consumed.
    """
    runs = df.select(
        col(position).cast("bigint").alias("place"),
        value.alias("first"),
        value.alias("last"),
    )
    runs = runs.withColumn("descents", lit(0))
    for bucket in [shiftright("place", 16)] * 3 + [isnull("place")]:
        previous = lag("last").over(Window.partitionBy("bucket").orderBy("place"))
        runs = (
            runs.withColumn("bucket", bucket)
            .withColumn("descents", col("descents") + flag(col("first") < previous))
            .groupBy("bucket")
            .agg(min_by("first", "place"), max_by("last", "place"), F.sum("descents"))
            .toDF(*runs.columns)
        )
    return runs.selectExpr("ifnull(sum(descents), 0) AS descents")


def with_group_row_number(
    df: DataFrame, order: Order, by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Number the rows of each group from 1. Intended for reports whose groups are known to be small."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_n_rows(
    df: DataFrame, order: Order, n: int, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Return the top `n` rows of each group, or of the whole table, numbered from 1."""
    if not by:
        top = df.orderBy(*order).limit(n).toArrow()
        return df.sparkSession.createDataFrame(
            top.append_column(name, pa.array(range(1, len(top) + 1), pa.int32()))
        )
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        # Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
        return with_group_row_number(df, order, by, name).filter(col(name) <= n)
    numbered = with_running_totals(
        df.withColumn("_one", lit(1)), by, order, ["_one"], spread=True
    )
    row_number = col("_one_running")
    return numbered.filter(row_number <= n).select(
        *df.columns, row_number.cast("int").alias(name)
    )


def sample_rows(
    df: DataFrame, key: str, n: int = 500, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """Return a deterministic sample of `n` rows per group that depends only on `key` and `seed`."""
    return top_n_rows(
        df.withColumn("_draw", seeded_hash(col(key), seed)), ["_draw"], n, by
    ).drop("_draw")
