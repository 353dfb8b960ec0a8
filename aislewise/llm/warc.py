"""Write fetched pages to WARC archives and read archives as a table of records, which `captures` then assembles."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, md5, octet_length, sha1, struct, to_json, unhex

from aislewise.llm.storage import create_file, open_stream, create_output_dir
from aislewise.llm.tasks import BLOCK_BYTES, Batches, arrow_schema, iter_row_blocks
from aislewise.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Fields,
    serialize_fields,
    parse_fields,
    parse_records,
    record_bytes,
    split_http,
)
from aislewise.operators.skew import LookupTable
from aislewise.schemas import require_columns
from aislewise.workspace import materialize

FETCH_COLUMNS = (
    "fetch_id",
    "url",
    "fetched_at",
    "request_head",
    "response_head",
    "payload",
    "metadata",
)
MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, concurrent_to array<string>,"
    " refers_to string, content_type string, stated_digest string, http_head string, fields map<string, string>,"
    " payload_bytes bigint, payload_sha1 string, payload binary"
)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_GZIP_OPTIONS = {"level": 3, "wbits": 31}
_BYTES_PER_HEADER = 500


def write_archives(
    fetches: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write request, response and metadata records for each fetch to a new folder; return each `file` and its size.

    `fetches` must have the `FETCH_COLUMNS`: each head holds the HTTP start line and headers, `payload` is binary, and
    `metadata` is a string map. Request and metadata records reference the response in `WARC-Concurrent-To`. Payloads of
    at least `min_revisit_bytes` are deduplicated: the copy with the largest `fetch_id` is stored, and the others become
    revisit records that refer to it.

    Each partition is written to one `.warc.gz` with a gzip member per record. Only digests are shuffled, provided the
    duplicated ones are few enough to broadcast. Task retries are idempotent: same records, same file name.

    A null payload, head or metadata is treated as empty. A null URL defaults to `about:blank` and a null timestamp to
    the Unix epoch. Null ids rank lowest. Record ids are derived from the row, so duplicate rows produce identical
    records. Extra columns are ignored, and empty input produces an empty folder.
    """
    require_columns(fetches, FETCH_COLUMNS, "fetch table")
    folder = create_output_dir(fetches.sparkSession, folder)
    fetched_at_utc = "timestampadd(SECOND, ifnull(unix_seconds(fetched_at), 0), TIMESTAMP_NTZ '1970-01-01')"
    normalized = fetches.selectExpr(
        "fetch_id",
        "ifnull(url, 'about:blank') AS url",
        f"""date_format({fetched_at_utc}, "yyyy-MM-dd'T'HH:mm:ss'Z'") AS date""",
        "ifnull(request_head, '') AS request_head",
        "ifnull(response_head, '') AS response_head",
        "ifnull(payload, X'') AS payload",
        "metadata",
    ).withColumn("digest", unhex(sha1("payload")))
    normalized = normalized.withColumn(
        "name", md5(to_json(struct(*normalized.drop("payload").columns)))
    )

    dedup_candidates = normalized.filter(octet_length("payload") >= min_revisit_bytes)
    latest = F.max(struct("fetch_id", "name", "url", "date")).alias("original")
    originals = (
        dedup_candidates.groupBy("digest")
        .agg(latest, count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    joined = LookupTable(originals, ["digest"]).attach_to(normalized).drop("fetch_id")
    return materialize(
        joined.mapInArrow(
            partial(_write_archive, folder), "file string, records bigint, bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` as one row per record. Each file is streamed by a single task.

    Rows contain the main header fields, `http_head` for HTTP records, `fields` for metadata records, and the size and
    SHA-1 of the payload as read. With `with_payloads=False`, `payload` is null, which keeps downstream shuffles small.
    Missing header fields are null. A corrupt file fails the job; an empty folder returns no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    return files.mapInArrow(
        partial(_read_files, arrow_schema(_RECORD_SCHEMA), with_payloads),
        _RECORD_SCHEMA,
    )


def _write_archive(folder: str, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    record_count = bytes_written = 0
    with create_file(path) as archive:
        for fetches in iter_row_blocks(chain([first_batch], batches), "payload"):
            for record in chain.from_iterable(
                map(_serialize_fetch, fetches.to_pylist())
            ):
                bytes_written += archive.write(zlib.compress(record, **_GZIP_OPTIONS))
                record_count += 1
    yield pa.record_batch(
        {"file": [path], "records": [record_count], "bytes": [bytes_written]}
    )


def _record_id(name: str, record_type: str = "response") -> str:
    return f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{name}/{record_type}').urn}>"


def _serialize_fetch(fetch: dict) -> Iterator[bytes]:
    """Yield the serialized request, response (or revisit) and metadata records for one fetch."""
    name, original = fetch["name"], fetch["original"]
    response_id = _record_id(name)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        common_headers = {
            "WARC-Record-ID": record_id,
            "WARC-Date": fetch["date"],
            "WARC-Target-URI": fetch["url"],
        }
        return record_bytes(
            {
                "WARC-Type": record_type,
                **common_headers,
                **extra_headers,
                "Content-Type": content_type,
            }.items(),
            block,
        )

    concurrent_to = {"WARC-Concurrent-To": response_id}
    request_head = _normalize_http_head(fetch["request_head"])
    response_head = _normalize_http_head(fetch["response_head"])
    yield build_record(
        "request",
        _record_id(name, "request"),
        "application/http;msgtype=request",
        request_head,
        concurrent_to,
    )
    digest_header = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(fetch['digest']).decode()}"
    }
    if original is None or original["name"] == name:
        yield build_record(
            "response",
            response_id,
            "application/http;msgtype=response",
            response_head + fetch["payload"],
            digest_header,
        )
    else:
        revisit_headers = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["name"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        yield build_record(
            "revisit",
            response_id,
            "application/http;msgtype=response",
            response_head,
            digest_header | revisit_headers,
        )
    metadata = serialize_fields(fetch["metadata"] or [])
    yield build_record(
        "metadata",
        _record_id(name, "metadata"),
        "application/warc-fields",
        metadata,
        concurrent_to,
    )


def _normalize_http_head(head: str) -> bytes:
    """Encode an HTTP head with only its final blank line, as readers would treat an earlier one as the payload start."""
    return b"\r\n".join(filter(None, head.encode().splitlines())) + b"\r\n\r\n"


def _read_files(schema: pa.Schema, with_payloads: bool, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_stream(path), BLOCK_BYTES) as stream:
            for header, block in parse_records(stream, path):
                rows.append(
                    {"file": path, **_record_to_row(header, block, with_payloads)}
                )
                buffered_bytes += _BYTES_PER_HEADER + len(block)
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(header: Fields, block: bytes, with_payloads: bool) -> dict:
    row = {
        column: header[name][0]
        for column, name in _HEADER_COLUMNS.items()
        if name in header
    }
    content_type = row.get("content_type", "").lower()
    if content_type.startswith("application/http"):
        row["http_head"], block = split_http(block)
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = [
            (name, "\n".join(values))
            for name, values in parse_fields(block.splitlines()).items()
        ]
    return row | {
        "concurrent_to": header.get("warc-concurrent-to", []),
        "payload_bytes": len(block),
        "payload_sha1": hashlib.sha1(block).hexdigest(),
        "payload": block if with_payloads else None,
    }
