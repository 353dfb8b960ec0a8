"""Helpers for unpivoting, unioning and joining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    first,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)
from pyspark.sql.types import NumericType

from aislewise.functions.text import double_array, quote_identifier


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, the column name in `name`, and `value` as a double."""
    value_columns = [quote_identifier(column) for column in columns]
    cast_df = df.selectExpr(
        *keep, *[f"double({column}) AS {column}" for column in value_columns]
    )
    return cast_df.unpivot(list(keep), value_columns, name, "value")


def melt_by_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (`index`, `value`) rows, converting NaN to null. Cheaper than `melt` for statistics on many columns."""
    return df.selectExpr(f"posexplode({double_array(columns)}) AS (index, value)")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading `source_column`."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def full_outer_join_all(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full outer join any number of DataFrames on `by` in a single shuffle.

    The inputs must have distinct non-key columns and one row per join key, or a single row if `by` is empty.
    """
    struct_names = [f"_table_{i}" for i in range(len(dfs))]
    struct_dfs = [
        df.select(
            *by,
            struct(
                *[quote_identifier(column) for column in df.columns if column not in by]
            ).alias(name),
        )
        for name, df in zip(struct_names, dfs)
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
    merged_df = unioned_df.groupBy(*by).agg(
        *[first(name, ignorenulls=True).alias(name) for name in struct_names]
    )
    return merged_df.select(*by, *[f"{name}.*" for name in struct_names])


def fill_missing_indices(
    counts_df: DataFrame, by: Sequence[str], index_column: str, size: int
) -> DataFrame:
    """Return one row per group for each index from 0 to `size - 1`, filling missing counts with 0.

    `counts_df` must have at most one row per group and index, which limits each group to `size` rows.
    """
    count_columns = [
        name for name in counts_df.columns if name not in (*by, index_column)
    ]
    counts_by_index = map_from_entries(
        collect_list(struct(index_column, struct(*count_columns)))
    )
    entry = try_element_at("cells", index_column)
    return (
        counts_df.groupBy(*by)
        .agg(counts_by_index.alias("cells"))
        .withColumn(index_column, explode(sequence(lit(0), lit(size - 1))))
        .select(
            *by,
            index_column,
            *[coalesce(entry[name], lit(0)).alias(name) for name in count_columns],
        )
    )
