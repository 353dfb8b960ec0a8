"""Helpers for comparing results and running tests under different Spark configurations."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from aislewise.queries import (
    audits_sql,
    evaluation_sql,
    events_sql,
    exploration_sql,
    features_sql,
    models_sql,
    preparation_sql,
    streams_sql,
)
from aislewise.session import BROADCAST_BYTES_CONF, HEAVY_KEY_ROWS_CONF
from aislewise.workspace import materialize

TABLES = (
    "raw_events",
    "late_events",
    "export_lines",
    "event_archive",
    "profile_archive",
    "behavior_archive",
    "holdout_scores",
)

_SQL_MODULES = (
    events_sql,
    features_sql,
    audits_sql,
    exploration_sql,
    preparation_sql,
    models_sql,
    evaluation_sql,
    streams_sql,
)
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in _SQL_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

# Forces the large-data code paths on small tables: skewed keys, multiple partitions and no broadcast joins.
LARGE_DATA_SETTINGS = {
    HEAVY_KEY_ROWS_CONF: "5",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the given settings that shares the existing SparkContext."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def cluster_of(spark: SparkSession, cores: int) -> Iterator[None]:
    """Temporarily set Spark's default parallelism to `cores`."""
    conf = spark._jsc.sc().conf()
    conf.set("spark.default.parallelism", str(cores))
    try:
        assert spark.sparkContext.defaultParallelism == cores
        yield
    finally:
        conf.remove("spark.default.parallelism")


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in materialize(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    is_positive = np.array(list(labels)) == 1
    y_score = np.array(list(scores))
    return float(
        np.mean(np.sign(y_score[is_positive, None] - y_score[~is_positive]) + 1) / 2
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_table(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    left = _normalize_arrow_types(actual.toArrow())
    right = _normalize_arrow_types(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert left.column_names == right.column_names
    assert (
        left.schema.types == right.schema.types
    ), f"{left.schema} differs from {right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        for name, a, b in zip(left.column_names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
                if both_floats
                else a == b
            )
            assert is_equal, f"{name} is {a!r} instead of {b!r} in {actual_row}"


def _normalize_arrow_types(table: pa.Table) -> pa.Table:
    """Normalize type details that differ between Spark and DuckDB: timestamp time zones and list field names."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return pa.table(
        [column.cast(normalize_type(column.type)) for column in table.columns],
        table.column_names,
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
