"""Group individual WARC records into one nested row per capture.

Crawlers link the records of a fetch with `WARC-Concurrent-To`, but the direction varies: the request may reference the
response or vice versa, and metadata may reference either. The records may also be in different files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from aislewise.operators.skew import LookupTable, skew_join
from aislewise.workspace import materialize

RECORDS_PER_ROW = 1000

# Record types that contain or reference the fetched content.
_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")
_NESTED_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "refers_to",
    "http_head",
    "fields",
    "payload_bytes",
    "payload_sha1",
    "payload",
)


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records from `read_archives` into rows of `capture_id`, `part`, `response`, `requests` and `metadata`.

    Each primary record (response, revisit or resource) defines a capture. Auxiliary records (request or metadata) are
    assigned to the nearest primary record, following links in either direction through any number of auxiliary records.
    Ties are broken by the smallest id. An unmatched auxiliary record becomes its own capture with a null `response`.
    Other record types, such as warcinfo, are dropped.

    Arrays are sorted by record id. A capture with more than `records_per_row` auxiliary records is split across rows by
    `part`, with its response in part 0. Records are deduplicated by id, and a missing id is replaced by a content hash.
    Extra columns are ignored, and empty input returns an empty result.
    """
    record_struct = struct(*_NESTED_COLUMNS)
    record_id = coalesce("record_id", sha2(to_json(record_struct), 256)).alias(
        "record_id"
    )
    is_primary = col("record_type").isin(*_PRIMARY_RECORD_TYPES).alias("is_answer")
    filtered = records.filter(
        col("record_type").isin(*_PRIMARY_RECORD_TYPES, *_AUXILIARY_RECORD_TYPES)
    )
    staged = materialize(
        filtered.select(
            record_id, is_primary, "concurrent_to", record_struct.alias("record")
        )
    )

    capture_ids = _resolve_capture_ids(staged)
    n_parts = ceil(count("*") / records_per_row).alias("parts")
    oversized = LookupTable(
        capture_ids.groupBy("capture_id").agg(n_parts).filter("parts > 1"),
        ["capture_id"],
    )
    assignments = oversized.attach_to(capture_ids).selectExpr(
        "record_id", "capture_id", "pmod(xxhash64(record_id), parts) AS part"
    )
    auxiliary = (
        staged.filter("NOT is_answer")
        .dropDuplicates(["record_id"])
        .join(assignments, "record_id", "left")
    )
    combined = auxiliary.unionByName(
        staged.filter("is_answer"), allowMissingColumns=True
    )
    keys = [
        coalesce("capture_id", "record_id").alias("capture_id"),
        coalesce("part", lit(0)).alias("part"),
    ]
    return combined.groupBy(keys).agg(
        first(when(col("is_answer"), col("record")), ignorenulls=True).alias(
            "response"
        ),
        _records_of_type("request").alias("requests"),
        _records_of_type("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the `response` and `metadata` of the capture that holds each revisit's payload.

    The column is null for non-revisits and when the referenced capture is missing from the input.
    """
    captures = materialize(captures).withColumn(
        "original_id", col("response.refers_to")
    )
    original_ids = LookupTable(
        captures.select(col("original_id").alias("capture_id")).dropna().distinct(),
        ["capture_id"],
    )
    originals = original_ids.attach_to(
        captures.filter("response IS NOT NULL"), "left_semi"
    )
    originals = originals.selectExpr(
        "capture_id AS original_id", "struct(response, metadata) AS original"
    )
    return (
        LookupTable(originals, ["original_id"])
        .attach_to(captures.drop("original"))
        .drop("original_id")
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked auxiliary `record_id` to a `capture_id` by breadth-first search from the primary records."""
    edges = records.select(
        "record_id", "is_answer", explode("concurrent_to").alias("neighbour")
    )
    auxiliary_ids = records.filter("NOT is_answer").select("record_id").distinct()
    forward_edges = edges.filter("NOT is_answer").drop("is_answer")
    reverse_edges = edges.selectExpr("neighbour AS record_id", "record_id AS neighbour")
    pending_edges = forward_edges.union(
        materialize(skew_join(reverse_edges, auxiliary_ids, ["record_id"], "left_semi"))
    )
    frontier = (
        records.filter("is_answer")
        .selectExpr("record_id", "record_id AS capture_id")
        .distinct()
    )
    capture_ids = frontier.limit(0)
    while not (pending_edges.isEmpty() or frontier.isEmpty()):
        candidates = skew_join(
            pending_edges,
            frontier.toDF("neighbour", "capture_id"),
            ["neighbour"],
            "inner",
        )
        frontier = materialize(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        capture_ids = capture_ids.union(frontier)
        pending_edges = materialize(
            pending_edges.join(frontier, "record_id", "left_anti")
        )
    return capture_ids


def _records_of_type(record_type: str) -> Column:
    records = collect_list(
        when(col("record.record_type") == record_type, col("record"))
    )

    def compare_by_id(left: Column, right: Column) -> Column:
        return (
            when(left.record_id < right.record_id, -1)
            .when(left.record_id > right.record_id, 1)
            .otherwise(0)
        )

    return array_sort(records, compare_by_id)
