"""Test WARC round trips, and capture assembly on handwritten archives. All fetches are synthetic test data."""

import gzip
import io
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from aislewise.errors import InputError
from aislewise.llm import warc
from aislewise.llm.captures import assemble_captures, resolve_revisits
from aislewise.llm.warc import read_archives, write_archives
from aislewise.llm.warc_format import parse_records
from aislewise.operators.small_tables import create_small_table
from tests.support import create_session

FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, request_head string, response_head string, payload binary,"
    " metadata map<string, string>"
)
NOON = datetime(2025, 5, 1, 12, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\xff\x00"
PAYLOADS = [
    b"x" * 1000,
    b"x" * 1000,
    b"x" * 1000,
    b"y" * 999,
    b"y" * 999,
    RECORD_LIKE_PAYLOAD,
    b"",
    b"z" * 5_000_000,
]


def fetch(fetch_id, payload):
    url = f"http://example.org/{fetch_id}"
    return (
        fetch_id,
        url,
        NOON,
        "GET / HTTP/1.1",
        "HTTP/1.1 200 OK",
        payload,
        {"n": str(fetch_id)},
    )


def make_fetches(spark, rows):
    return (
        create_small_table(spark, rows, FETCH_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS digest", "2 AS original", "3 AS name")
    )


def make_record(record_type, record_id, *concurrent_to):
    lines = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to),
    ]
    lines += [f"WARC-Record-ID: {record_id}"] if record_id else []
    return "\r\n".join(
        ["WARC/1.0", *lines, "Content-Length: 2", "", "ok", "", ""]
    ).encode()


def get_record_ids(records):
    return [record.record_id for record in records]


@pytest.mark.parametrize("session", ["spark", "large"])
def test_fetches_round_trip_exactly(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    files_df = write_archives(
        make_fetches(spark, [fetch(*row) for row in enumerate(PAYLOADS)]),
        str(tmp_path / "a b"),
    )
    assert sum(row.records for row in files_df.collect()) == 3 * len(PAYLOADS)
    captures = resolve_revisits(
        assemble_captures(read_archives(spark, str(tmp_path / "a b")))
    ).collect()
    captures.sort(key=lambda row: row.metadata[0].fields["n"])
    assert [row.response.record_type for row in captures] == ["revisit"] * 2 + [
        "response"
    ] * 6
    assert [(row.original or row).response.payload for row in captures] == PAYLOADS
    assert [row.original.metadata[0].fields["n"] for row in captures[:2]] == ["2", "2"]
    for fetch_id, row in enumerate(captures):
        assert (row.response.target_uri, row.response.http_head) == (
            f"http://example.org/{fetch_id}",
            "HTTP/1.1 200 OK",
        )
        assert [record.http_head for record in row.requests] == ["GET / HTTP/1.1"]


def test_edge_case_fetches_produce_valid_records_in_non_utc_session(spark, tmp_path):
    spark = create_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    url = "http://example.org/\r\nWARC-Type: forged"
    header_injection_row = (
        2,
        url,
        NOON,
        None,
        "HTTP/1.1 200 OK\n\nA: b\n",
        b"body",
        {"k": None},
    )
    write_archives(
        make_fetches(
            spark, [(None,) * 7, header_injection_row, *[fetch(1, b"x" * 2000)] * 2]
        ),
        str(tmp_path),
    )
    raw = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert raw.count(b"\r\nWARC-Type: ") == 12
    responses = [
        row.response
        for row in assemble_captures(read_archives(spark, str(tmp_path))).collect()
    ]
    assert sorted(
        (record.target_uri, record.date, record.payload) for record in responses
    ) == [
        ("about:blank", "1970-01-01T00:00:00Z", b""),
        ("http://example.org/%0D%0AWARC-Type: forged", "2025-05-01T12:00:00Z", b"body"),
        ("http://example.org/1", "2025-05-01T12:00:00Z", b"x" * 2000),
    ]


def test_assembly_follows_links_transitively_in_both_directions_across_files(
    large, tmp_path
):
    plain_records = [
        make_record("warcinfo", "i"),
        make_record("response", "A", "a1"),
        make_record("request", "b1", "B"),
    ]
    plain_records += [make_record("resource", "C")]
    gzip_records = [
        make_record("request", "a1"),
        make_record("metadata", "a2", "a1"),
        make_record("metadata", "a3", "a2", "gone"),
    ]
    gzip_records += [
        make_record("revisit", "B"),
        make_record("request", "b1", "B"),
        make_record("metadata", "both", "C", "B"),
    ]
    gzip_records += [
        make_record("request", "orphan", "gone"),
        make_record("response", None),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records_df = read_archives(large, str(tmp_path)).selectExpr(
        "*", "1 AS capture_id", "2 AS part"
    )
    captures_by_id = {
        row.capture_id[:6]: (
            row.response and row.response.record_id,
            get_record_ids(row.requests),
            get_record_ids(row.metadata),
        )
        for row in assemble_captures(records_df).collect()
    }
    assert captures_by_id.pop("A") == ("A", ["a1"], ["a2", "a3"])
    assert captures_by_id.pop("B") == ("B", ["b1"], ["both"])
    assert captures_by_id.pop("C") == ("C", [], [])
    assert captures_by_id.pop("orphan") == (None, ["orphan"], [])
    assert list(captures_by_id.values()) == [(None, [], [])]


def test_oversized_capture_is_split_across_rows_without_data_loss(spark, tmp_path):
    metadata_records = [make_record("metadata", f"m{n}", "A") for n in range(200)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_record("response", "A"), *metadata_records])
    )
    rows = assemble_captures(
        read_archives(spark, str(tmp_path)), records_per_row=20
    ).collect()
    assert sorted(
        record_id for row in rows for record_id in get_record_ids(row.metadata)
    ) == sorted(f"m{n}" for n in range(200))
    assert max(len(row.metadata) for row in rows) < 40
    assert [row.part for row in rows if row.response] == [0]


def test_task_retry_after_partial_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_record_bytes = warc.record_bytes

    def fail_first_attempt(fields, block):
        if TaskContext.get().attemptNumber() == 0 and block.startswith(b"n: "):
            raise ConnectionResetError
        return original_record_bytes(fields, block)

    monkeypatch.setattr(warc, "record_bytes", fail_first_attempt)
    write_archives(
        make_fetches(spark, [fetch(fetch_id, b"page") for fetch_id in range(30)]),
        str(tmp_path),
    )
    assert any(tmp_path.glob(".part-*"))
    assert read_archives(spark, str(tmp_path)).selectExpr(
        "count(*)", "count(DISTINCT record_id)"
    ).first() == (90, 90)


def test_folded_header_lines_are_joined():
    ((fields, block),) = parse_records(
        io.BytesIO(b"WARC/1.1\r\nA: b\r\n\tc\r\nContent-Length: 0\r\n\r\n"), "test"
    )
    assert (fields["a"], block) == (["b c"], b"")


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "data",
    [make_record("response", "A")[:-5], b"not a record", b"WARC/1.1\r\nA: b\r\n\r\n"],
)
def test_corrupt_archive_raises_input_error(data):
    with pytest.raises(InputError, match="damaged"):
        list(parse_records(io.BytesIO(data), "test"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_archives(make_fetches(spark, []), str(tmp_path / "new")).collect() == []
    )
    assert (
        resolve_revisits(
            assemble_captures(read_archives(spark, str(tmp_path / "new")))
        ).collect()
        == []
    )
