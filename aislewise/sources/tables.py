"""Read and write tables. Paths ending in `.parquet` use Parquet; other paths default to CSV with a header."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from aislewise import schemas
from aislewise.session import run_concurrently
from aislewise.sources.files import exists, list_folder

_CSV_DIALECT = {"header": True, "escape": '"', "timeZone": "UTC"}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampFormat": schemas.EVENT_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null marker absent from the data, so unquoted empty fields read as null and quoted ones as empty strings.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0", "mode": "FAILFAST"}
# `multiLine` makes files unsplittable, so enable it only for tables already written as part files.
_CSV_PART_READ_OPTIONS = {**_CSV_READ_OPTIONS, "multiLine": True, "lineSep": "\n"}

_EVENT_COLUMN_TYPES = {
    **schemas.EVENT_SCHEMA,
    **dict.fromkeys(schemas.CATEGORY_LEVELS, "string"),
    schemas.ARRIVAL_POSITION: "bigint",
    schemas.STORED_POSITION: "bigint",
}
_USER_COLUMN_TYPES = {**schemas.PROFILE_SCHEMA, **schemas.BEHAVIOR_SCHEMA}


def _has_parquet_suffix(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a table is Parquet, based on the suffix of its path or of the first file in its directory."""
    return _has_parquet_suffix(path) or _has_parquet_suffix(
        next(list_folder(spark, path), "")
    )


def read_table(
    spark: SparkSession, path: str, known_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table. CSV column types come from `known_types`; any others are inferred in an extra pass."""
    if is_parquet_table(spark, path):
        return spark.read.parquet(path)
    column_types = known_types or {}
    reader = spark.read.options(
        **(
            _CSV_PART_READ_OPTIONS
            if exists(spark, f"{path}/_SUCCESS")
            else _CSV_READ_OPTIONS
        )
    )
    df = reader.csv(path)
    if not set(df.columns) <= set(column_types):
        df = reader.csv(path, inferSchema=True)
    fields = [
        StructField(name, DataType.fromDDL(column_types.get(name, dtype)))
        for name, dtype in df.dtypes
    ]
    return reader.schema(StructType(fields)).csv(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw or cleaned event log from Parquet, CSV or gzip CSV. `event_time` keeps its stored type."""
    events = read_table(spark, path, _EVENT_COLUMN_TYPES)
    schemas.require_columns(events, schemas.EVENT_COLUMNS, "event log")
    dtypes = dict(events.dtypes)
    casts = {
        name: dtype
        for name, dtype in schemas.EVENT_SCHEMA.items()
        if name != "event_time" and dtypes[name] != dtype
    }
    return events.withColumns(
        {name: events[name].cast(dtype) for name, dtype in casts.items()}
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read a user profile or behaviour table."""
    users = read_table(spark, path, _USER_COLUMN_TYPES)
    schemas.require_columns(users, [schemas.USER], "user table")
    return users


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` under `base_dir`."""
    return f"{base_dir}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`."""
    return read_table(spark, table_path(base_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` and read it back. Overwrite a previous output table, but raise if `path` holds anything else."""
    if not all(name.startswith("part-") for name in list_folder(df.sparkSession, path)):
        raise FileExistsError(f"{path} exists and is not an earlier output table.")
    reader = df.sparkSession.read.schema(df.schema)
    # Results computed on the driver are small, so write them to a single file to preserve row order.
    writer = (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite")
    if _has_parquet_suffix(path):
        writer.parquet(path)
        return reader.parquet(path)
    writer.options(**_CSV_WRITE_OPTIONS).csv(path)
    return reader.options(
        **_CSV_PART_READ_OPTIONS, timestampFormat=schemas.EVENT_TIME_FORMAT
    ).csv(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently to `<base_dir>/<name>.parquet` and return DataFrames backed by the written files."""
    writes = {
        name: partial(write_table, df, table_path(base_dir, name))
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)
