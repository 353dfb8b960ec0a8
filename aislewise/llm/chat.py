"""Format conversations with text, images, audio and documents for fine-tuning. See `chat_template` for the format."""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.llm.byte_bpe import ByteBpe
from aislewise.llm.chat_template import (
    Flattener,
    MediaTokenCosts,
    read_turns,
    parse_parts,
    unescape,
)
from aislewise.llm.corpus import sanitize_text
from aislewise.llm.tasks import Batches, slice_by_size, broadcast_model
from aislewise.operators.ordering import with_running_totals
from aislewise.operators.skew import LookupTable
from aislewise.schemas import require_columns

SEGMENT_BYTES = 2**20

_SEGMENT_SCHEMA = (
    "segment bigint, n_turns bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>,"
    " attachments array<struct<type: string, uri: string, start: bigint, end: bigint, n_tokens: bigint>>,"
    " n_tokens bigint"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_RENDER_BYTES = 8 * 2**20
_DIGESTS_PER_BATCH = 5_000


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap `text` in the `parts` column that `format_conversations` expects. Null text becomes an empty string."""
    return turns.withColumn(
        "parts", array(struct(lit("text").alias("type"), sanitize_text().alias("text")))
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: ByteBpe,
    costs: MediaTokenCosts = MediaTokenCosts(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Flatten rows of `conv_id`, `turn`, `role` and `parts` into one training text per conversation.

    A part is a struct with a `type` (text, image, audio or document) and any of `text`, `uri`, `width`, `height`,
    `seconds` and `pages`. The result has `conv_id`, `segment`, `n_turns`, `text`, `loss_spans` (the assistant's text),
    `attachments` (one per placeholder), `n_tokens` (including attachment tokens) and `is_whole`. Spans are zero-based,
    end-exclusive code point offsets.

    Conversations larger than `segment_bytes` are split at turn boundaries into segments numbered in ascending order, so
    that no task has to hold the whole conversation. Turns are never split or dropped, regardless of size.

    Turns are ordered by `turn` (nulls last), then by role and content. Duplicate rows are kept as separate turns. Null
    roles become empty strings, null parts are skipped, and null ids are grouped into one conversation. Extra columns
    are ignored, and empty input returns an empty result.
    """
    require_columns(turns, ["conv_id", "turn", "role", "parts"], "conversation table")
    entry = struct(
        col("turn").isNull().alias("last"),
        "turn",
        sanitize_text("role").alias("role"),
        "parts",
    )
    entries = turns.select(
        "conv_id", entry.alias("entry"), octet_length(to_json(entry)).alias("bytes")
    )
    sizes = entries.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"))
    oversized = LookupTable(
        sizes.where(col("bytes") > segment_bytes).select("conv_id"), ["conv_id"]
    )

    schema = _schema_with_conv_id(turns, _SEGMENT_SCHEMA)
    render = partial(
        _render,
        broadcast_model(turns.sparkSession, vocabulary),
        costs,
        to_arrow_schema(schema),
    )

    def render_segments(df: DataFrame, is_whole: bool) -> DataFrame:
        aggregations = [
            sort_array(collect_list("entry")).alias("entries"),
            F.sum("bytes").alias("bytes"),
        ]
        rendered = (
            df.groupBy("conv_id", "segment")
            .agg(*aggregations)
            .mapInArrow(render, schema)
        )
        return rendered.withColumn("is_whole", lit(is_whole))

    unsegmented = render_segments(
        oversized.attach_to(entries, "left_anti").withColumn("segment", lit(0)),
        is_whole=True,
    )
    if oversized.table.isEmpty():
        return unsegmented
    oversized_entries = oversized.attach_to(entries, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    running_totals = with_running_totals(
        oversized_entries, ["conv_id"], ["entry", "copy"], ["bytes"], spread=True
    )
    segmented = running_totals.withColumn(
        "segment", expr(f"(bytes_running - bytes) div {segment_bytes}")
    )
    return unsegmented.union(render_segments(segmented, is_whole=False))


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for validation against the source data.

    For each `conv_id`, return `n_turns`, the SHA-256 of all roles and contents (each newline-terminated), the length and
    SHA-256 of the unescaped text in the loss spans, and `formatted_chars`. Hashing is sequential, so the segments of a
    long conversation are streamed through a single task, one at a time.
    """
    schema = _schema_with_conv_id(formatted, _DIGEST_SCHEMA)
    compute_digests = partial(_digest_batches, to_arrow_schema(schema))
    columns = ["conv_id", "segment", "text", "loss_spans"]
    unsegmented = formatted.where("is_whole").select(columns)
    segmented = (
        formatted.where("NOT is_whole")
        .select(columns)
        .repartition("conv_id")
        .sortWithinPartitions(columns[:2])
    )
    return unsegmented.mapInArrow(compute_digests, schema).union(
        segmented.mapInArrow(compute_digests, schema)
    )


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    )


def _render(
    vocabulary: Broadcast, costs: MediaTokenCosts, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        for block in slice_by_size(batch["bytes"].to_numpy(), _RENDER_BYTES):
            rows = batch[block].to_pylist()
            segments = [_flatten(row["entries"], costs) for row in rows]
            plain_texts = pa.array(
                [text for segment in segments for text in segment.plain], pa.string()
            )
            token_counts = map(len, vocabulary.value.encode_all(plain_texts))
            for row, segment in zip(rows, segments):
                row.update(
                    n_turns=len(row["entries"]),
                    text="".join(segment.pieces),
                    loss_spans=segment.loss_spans,
                    attachments=segment.attachments,
                    n_tokens=segment.fixed_tokens
                    + sum(islice(token_counts, len(segment.plain))),
                )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _flatten(entries: list[dict], costs: MediaTokenCosts) -> Flattener:
    flattener = Flattener(costs)
    for entry in entries:
        flattener.add_turn(entry["role"], parse_parts(entry["parts"] or []))
    return flattener


def _digest_batches(schema: pa.Schema, batches: Batches) -> Batches:
    segments = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, rows)
        for conv_id, rows in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_conversation(conv_id: object, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for role, content in read_turns(segment["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
