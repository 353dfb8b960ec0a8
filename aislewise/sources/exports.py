"""Read, write and parse the shop's CSV exports: plain or gzip files that may contain malformed lines.

Spark's CSV reader accepts padded numbers, stray quotes and literals such as `NaN`. Each line is therefore validated
against the export format first, and invalid lines are preserved verbatim for inspection.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    left,
    length,
    lit,
    replace,
    struct,
    url_decode,
    url_encode,
    when,
)

from aislewise.functions.numeric import is_finite
from aislewise.functions.times import parse_utc
from aislewise.schemas import EVENT_COLUMNS, EVENT_SCHEMA, to_ddl

HEADER = ",".join(EVENT_COLUMNS)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EVENT_COLUMNS) - 1}}}\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"
_STRING_SCHEMA = to_ddl(dict.fromkeys(EVENT_COLUMNS, "string"))


def write_export_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived `(line_id, file_name, line_text)` rows to CSV files, gzipped if the name ends in `.gz`.

    `output_dir` must not already exist. Each export becomes a `file_name=<name>` partition directory of part files,
    so that large exports can be written and read in parallel.
    """
    is_gzip = col("file_name").endswith(".gz")
    for condition, compression, mode in (
        (~is_gzip, "none", "errorifexists"),
        (is_gzip, "gzip", "append"),
    ):
        (
            lines.filter(condition)
            .withColumn("file_name", url_encode("file_name"))
            .sortWithinPartitions("file_name", "line_id")
            .select("file_name", "line_text")
            .write.mode(mode)
            .partitionBy("file_name")
            .text(output_dir, compression=compression)
        )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `(file_name, line_text)` from export files, or from directories written by `write_export_files`."""
    lines = spark.read.text(path, lineSep="\n")
    if "file_name" in lines.columns:
        lines = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
        file_name = coalesce(url_decode("file_name"), lit(""))
    else:
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
    raw_line = col("value")
    line_without_cr = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return lines.select(
        file_name.alias("file_name"), line_without_cr.alias("line_text")
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed event columns, skipping blank lines and headers.

    For a malformed line, all nine event columns are null and `bad_line` holds the raw text.
    """
    line = col("line_text")
    raw_fields = when(
        line.rlike(_RECORD_PATTERN), from_csv(line, _STRING_SCHEMA, {"escape": '"'})
    )
    typed_fields = struct(
        *[
            _cast_field(name, col(f"fields.{name}")).alias(name)
            for name in EVENT_COLUMNS
        ]
    )
    is_valid = col("fields").isNotNull()
    for name in EVENT_COLUMNS:
        is_valid &= col(f"fields.{name}").isNull() | col(f"typed.{name}").isNotNull()
    return (
        lines.filter(line.rlike(r"\S") & (line != HEADER))
        .withColumn("fields", raw_fields)
        .withColumn("typed", typed_fields)
        .withColumn("is_good", is_valid)
        .select(
            "file_name",
            *[
                when(col("is_good"), col(f"typed.{name}")).alias(name)
                for name in EVENT_COLUMNS
            ],
            when(~col("is_good"), line).alias("bad_line"),
        )
    )


def _cast_field(name: str, raw_value: Column) -> Column:
    """Cast a field to its schema type, returning null if it does not strictly match that type's format."""
    if name == "event_time":
        return parse_utc(raw_value)
    if EVENT_SCHEMA[name] == "bigint":
        return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast("bigint"))
    if EVENT_SCHEMA[name] == "double":
        number = raw_value.try_cast("double")
        return when(raw_value.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    return raw_value
