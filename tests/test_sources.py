import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.errors import MissingColumnsError
from aislewise.operators.small_tables import create_small_table
from aislewise.plans.user_tables import build_profile
from aislewise.sources import keyed_table
from aislewise.sources.exports import (
    HEADER,
    parse_export_lines,
    read_export_lines,
    write_export_files,
)
from aislewise.sources.files import read_json, write_json
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.tables import read_events, read_table, write_table
from tests.made_up_tables import make_event, make_raw_log
from tests.support import assert_same_table, rows

VALID_LINE = "2025-06-01 10:00:00 UTC,view,1,2,home,acme,3.5,4,s"
TEXT = st.text(st.sampled_from(list("ab,\"\\' \t#é🌿")), max_size=6)


@pytest.mark.parametrize("name", ["events.csv", "events.parquet"])
def test_events_round_trip(spark, tmp_path, name):
    brands = [
        "",
        None,
        " padded ",
        'a "quoted", name',
        "back\\slash",
        "NaN",
        "ゾ",
        "two\nlines",
        "a\r\nb\r",
    ]
    events_df = make_raw_log(
        spark,
        [
            make_event(brand=brand, category_id=2**60 + 1, price=0.1 + 0.2)
            for brand in brands
        ],
    )
    path = str(tmp_path / name)
    write_table(make_raw_log(spark), path)
    assert_same_table(write_table(events_df, path), events_df, tolerance=0)
    assert_same_table(read_events(spark, path), events_df, tolerance=0)


def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.csv"
    notes_path.write_text("keep me")
    for path in (notes_path, tmp_path):
        with pytest.raises(FileExistsError):
            write_table(make_raw_log(spark), str(path))
    assert notes_path.read_text() == "keep me"


def test_job_rejects_output_path_that_overwrites_input(spark, tmp_path):
    events_df = write_table(make_raw_log(spark), f"{tmp_path}/log.parquet")
    with pytest.raises(ValueError, match="would replace the input"):
        build_profile(
            spark, f"{tmp_path}/log.parquet", f"file://{tmp_path}/./log.parquet/"
        )
    assert events_df.count() == 14


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "log.csv.gz"
    path.write_bytes(
        gzip.compress(
            "\n".join(
                ",".join(line.split(",")[::-1]) for line in (HEADER, VALID_LINE)
            ).encode()
        )
    )
    assert read_events(spark, str(path)).select(
        "product_id", "price", "user_id"
    ).first() == (1, 3.5, 4)


def test_reads_parquet_directory_without_extension(spark, tmp_path):
    make_raw_log(spark).write.parquet(f"{tmp_path}/log")
    assert_same_table(read_events(spark, f"{tmp_path}/log"), make_raw_log(spark))


def test_infers_types_of_unknown_csv_columns(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,x\n")
    assert read_table(spark, str(tmp_path / "other.csv")).dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]


def test_read_events_raises_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "log.parquet")
    write_table(make_raw_log(spark).drop("price"), path)
    with pytest.raises(MissingColumnsError, match="price"):
        read_events(spark, path)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT, st.booleans()), min_size=60, max_size=80)
)
def test_csv_writer_lines_round_trip(spark, records):
    def format_csv_line(event_type, category_code, brand, user_session, quote_all):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        )
        writer.writerow(
            ["", event_type, 1, "", category_code, brand, 2.5, 3, user_session]
        )
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        (f"{index:03d}", format_csv_line(*record))
        for index, record in enumerate(records)
    ]
    parsed_df = parse_export_lines(
        create_small_table(spark, lines, "file_name string, line_text string")
    )
    actual = rows(
        parsed_df.select(
            "file_name",
            "event_type",
            "category_code",
            "brand",
            "user_session",
            "bad_line",
        )
    )
    assert [row[1:] for row in actual] == [
        (*(text or None for text in record[:4]), None) for record in records
    ]


def test_archived_lines_are_restored_to_plain_and_gzip_files(spark, tmp_path):
    archived = [
        (2, "a.csv.gz", "second"),
        (1, "a.csv.gz", "first"),
        (3, "../b.csv", "only"),
        (4, "", "nameless"),
    ]
    lines_df = create_small_table(
        spark, archived, "line_id bigint, file_name string, line_text string"
    ).coalesce(1)
    write_export_files(lines_df, f"{tmp_path}/exports")
    (gzip_path,) = tmp_path.glob("exports/file_name=a.csv.gz/*.gz")
    assert gzip.decompress(gzip_path.read_bytes()) == b"first\nsecond\n"
    assert rows(read_export_lines(spark, f"{tmp_path}/exports")) == sorted(
        row[1:] for row in archived
    )


def test_read_json_returns_empty_dict_for_missing_or_truncated_file(spark, tmp_path):
    write_json(spark, str(tmp_path / "whole.json"), {"é": [0.1]})
    (tmp_path / "cut.json").write_text('{"build": "a')
    actual = [
        read_json(spark, str(tmp_path / f"{name}.json"))
        for name in ("whole", "cut", "absent")
    ]
    assert actual == [{"é": [0.1]}, {}, {}]


def make_key_value_table(spark, *values):
    return create_small_table(spark, values, "key int, value string")


def test_upserts_replace_rows_by_key_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), max_layers=3)
    table.upsert(make_key_value_table(spark, (1, "a"), (2, "a"), (None, "a")))
    table.upsert(make_key_value_table(spark, (2, "b"), (3, "b")))
    table.upsert(make_key_value_table(spark, (3, "c"), (None, "c")))
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, "c"), (None, "c")]
    assert table.superseded_folders() == []
    table.upsert(make_key_value_table(spark, (1, "d")))
    assert rows(table.read()) == [(1, "d"), (2, "b"), (3, "c"), (None, "c")]
    assert (table.latest_version(), len(table.superseded_folders())) == (3, 4)


def test_uncommitted_write_is_ignored_and_replaced_by_next_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    table.upsert(make_key_value_table(spark, (1, "kept")))
    table.upsert(make_key_value_table(spark, (1, "half"), (2, "half")))
    write_json(spark, str(tmp_path / "manifest-1.json"), {})
    assert rows(table.read()) == [(1, "kept")]
    table.upsert(make_key_value_table(spark, (3, "new")))
    assert rows(table.read()) == [(1, "kept"), (3, "new")]


def test_small_upserts_do_not_rewrite_large_table_or_list_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(keyed_table, "list_folder")
    table = KeyedTable(spark, str(tmp_path), ("key",))
    table.upsert(
        spark.range(100_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    initial_files = set(table.read().inputFiles())
    for batch in range(40):
        table.upsert(make_key_value_table(spark, (batch % 30, f"batch {batch}")))
    current_df = table.read()
    assert initial_files < set(current_df.inputFiles())
    assert (
        len({file.rpartition("/")[0] for file in current_df.inputFiles()})
        <= table.max_layers
    )
    assert current_df.count() == 100_000
    assert rows(current_df.filter("key < 30")) == [
        (key, f"batch {key + 30 if key < 10 else key}") for key in range(30)
    ]
