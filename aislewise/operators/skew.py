"""Mitigate data skew caused by heavy keys, such as a crawler account or the `unknown` category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from aislewise.operators.joins import null_safe_join
from aislewise.session import get_broadcast_threshold, get_heavy_key_threshold
from aislewise.workspace import materialize

# A key below this fraction of the rows is no larger than a typical partition of a table that size. Fewer than
# 100,000 keys can exceed it, which bounds the size of the heavy key broadcast.
_MIN_HEAVY_KEY_FRACTION = 1e-5
_BYTES_PER_FIELD = 8
_BYTES_PER_HASH_ENTRY = 48


@dataclass(frozen=True)
class SkewSplit:
    """A subset of rows whose keys are either all heavy (need multiple tasks) or all small enough for one task each."""

    rows: DataFrame
    heavy: bool


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], sample_fraction: float = 1
) -> DataFrame | None:
    """Return the keys with too many rows for one task, with a broadcast hint, or None if there are none.

    Counting high-cardinality keys shuffles nearly the whole table. Set `sample_fraction` to estimate from a sample.
    """
    sample_df = df.sample(sample_fraction, seed=0) if sample_fraction < 1 else df
    counts_df = sample_df.groupBy(*keys).agg(count("*").alias("_rows"))
    threshold = greatest(
        lit(get_heavy_key_threshold(df.sparkSession) * sample_fraction),
        counts_df.agg(F.sum("_rows")).scalar() * _MIN_HEAVY_KEY_FRACTION,
    )
    heavy_keys_df = materialize(
        counts_df.filter(col("_rows") > threshold).select(*keys)
    )
    return None if heavy_keys_df.isEmpty() else broadcast(heavy_keys_df)


def split_by_skew(df: DataFrame, key: str) -> list[SkewSplit]:
    """Split a DataFrame into non-skewed rows and, if there are any, rows with heavy keys.

    The non-skewed split is repartitioned by `key`, so downstream aggregations, windows and joins on that key need no
    further shuffle. The heavy split is not repartitioned: each step pre-aggregates and shuffles it on a finer key.
    """
    heavy_keys_df = find_heavy_keys(df, [key])
    if heavy_keys_df is None:
        return [SkewSplit(df.repartition(key), heavy=False)]
    return [
        SkewSplit(
            null_safe_join(df, heavy_keys_df, [key], "left_anti").repartition(key),
            heavy=False,
        ),
        SkewSplit(null_safe_join(df, heavy_keys_df, [key], "left_semi"), heavy=True),
    ]


def skew_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a large lookup with unique keys to `facts_df`: a broadcast join for heavy keys, a shuffle join otherwise."""
    heavy_keys_df = find_heavy_keys(facts_df, keys)
    if heavy_keys_df is None:
        return null_safe_join(facts_df, lookup_df, keys, how)
    non_skewed_df = null_safe_join(
        null_safe_join(facts_df, heavy_keys_df, keys, "left_anti"), lookup_df, keys, how
    )
    heavy_lookup_df = broadcast(
        null_safe_join(lookup_df, heavy_keys_df, keys, "left_semi")
    )
    return non_skewed_df.union(
        null_safe_join(
            null_safe_join(facts_df, heavy_keys_df, keys, "left_semi"),
            heavy_lookup_df,
            keys,
            how,
        )
    )


class LookupTable:
    """A lookup table with one row per key, materialised and sized once, for joining to large, skewed tables."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.table = materialize(df)
        self.keys = list(keys)
        self.is_small = _estimate_size_bytes(self.table) <= get_broadcast_threshold(
            df.sparkSession
        )

    def attach_to(self, facts_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to `facts_df` using null-safe key equality.

        Small tables are broadcast and large ones use `skew_join`. A table without keys has a single row, whose
        columns are added to every row of `facts_df`.
        """
        if not self.keys:
            lookup_row = self.table.select(struct("*")).scalar()
            return (
                facts_df.withColumn("_lookup", lookup_row)
                .select("*", "_lookup.*")
                .drop("_lookup")
            )
        if self.is_small:
            return null_safe_join(facts_df, broadcast(self.table), self.keys, how)
        return skew_join(facts_df, self.table, self.keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame as an in-memory hash table."""
    return (
        df.select(
            F.sum(_estimate_value_bytes(struct("*"), df.schema) + _BYTES_PER_HASH_ENTRY)
        ).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    payload_bytes = lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes += octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes += sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes += _estimate_value_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        payload_bytes += _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return coalesce(payload_bytes, lit(0)) + _BYTES_PER_FIELD
