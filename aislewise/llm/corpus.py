"""Shared helpers for document operators, which take a DataFrame with `doc_id`, `text` and any extra columns.

Operators read only the columns they specify. Filters pass the input row through as a struct, so its columns are
returned unchanged and cannot collide with internal column names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from aislewise.operators.skew import LookupTable
from aislewise.schemas import require_columns

DOC_ID = "doc_id"
TEXT = "text"
TEXT_KEY = "text_key"
# Distinguishes rows with duplicate or null ids by text. Unlike a row number, it is deterministic across task retries.
ROW_KEY = (DOC_ID, TEXT_KEY)


def sanitize_text(column: str = TEXT) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each document's `ROW_KEY`, its sanitized `text`, and the original columns in a `row` struct."""
    require_columns(documents, [DOC_ID, TEXT], "document table")
    return documents.select(
        DOC_ID,
        xxhash64(TEXT).alias(TEXT_KEY),
        sanitize_text().alias(TEXT),
        struct("*").alias("row"),
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo `folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col(DOC_ID).cast("string")) % folds).eqNullSafe(fold)


def drop_rows(documents: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Anti-join documents against `rows_to_drop` on `ROW_KEY`. No text is shuffled if the keys fit in a broadcast."""
    keys = LookupTable(rows_to_drop.select(*ROW_KEY).distinct(), ROW_KEY)
    return keys.attach_to(with_row_key(documents), "left_anti").select("row.*")


def deduplicate_groups(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, plus all documents that are not in a group.

    `members` has one row per document row in a group of two or more, with its `ROW_KEY`, its `group` and a `wins` flag
    marking the candidates to keep.
    """
    key_stats = members.groupBy(*ROW_KEY, "group").agg(
        F.max("wins").alias("wins"), count("*").alias("rows")
    )
    dedup_lookup = LookupTable(key_stats, ROW_KEY)
    candidates = dedup_lookup.attach_to(with_row_key(documents)).filter(
        "wins IS NOT FALSE"
    )
    tied_groups = (
        dedup_lookup.table.filter("wins")
        .groupBy("group")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 1")
    )
    if tied_groups.isEmpty():
        return candidates.select("row.*")
    row_number = F.row_number().over(Window.partitionBy("group").orderBy(TEXT_KEY))
    deduplicated = (
        candidates.filter("wins").withColumn("place", row_number).filter("place = 1")
    )
    return (
        candidates.filter("wins IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
