"""Create small DataFrames from driver-side values, such as coefficients or analysis results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Uses Arrow so that reading it does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_ranked_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with a 1-based `position`, ranked by the last column descending, then by the first."""
    sorted_rows = sorted(rows, key=lambda row: (-(row[-1] or 0), row[0]))
    return create_small_table(
        spark,
        [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)],
        f"{schema}, position int",
    )
