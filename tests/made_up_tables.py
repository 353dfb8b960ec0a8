"""Small synthetic e-commerce tables for tests. Malformed timestamps, CSV lines and values are intentional."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.small_tables import create_small_table
from aislewise.schemas import (
    BEHAVIOR_SCHEMA,
    CATEGORY_LEVELS,
    EVENT_SCHEMA,
    PROFILE_SCHEMA,
    to_ddl,
)
from aislewise.sources.exports import HEADER

CRAWLER_USER_ID = 99

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SCHEMAS = {
    "raw_events": {"event_seq": "bigint", **EVENT_SCHEMA},
    "late_events": EVENT_SCHEMA,
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "event_archive": {
        "row_no": "bigint",
        **EVENT_SCHEMA,
        "event_time": "timestamp",
        **dict.fromkeys(CATEGORY_LEVELS, "string"),
    },
    "profile_archive": PROFILE_SCHEMA,
    "behavior_archive": BEHAVIOR_SCHEMA,
    "holdout_scores": {
        "user_id": "bigint",
        "model": "string",
        "feature_set": "string",
        "actual": "int",
        "pred_score": "double",
    },
}
_INVALID_TIMESTAMPS = (
    None,
    "",
    "2025-02-30 08:00:00 UTC",
    "2025-03-09 02:30:00",
    " 2025-03-09 02:30:00 UTC",
    "2025-03-0",
)
_NAMES = ("home", "Home", " home", "", "unknown", "café", "café", "～", "\U0001f33f")

EXAMPLE_EVENTS = [
    (
        "2024-01-01 10:00:00 UTC",
        "view",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        1,
        "s1",
    ),
    (
        "2024-01-01 10:00:00 UTC",
        "view",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        1,
        "s1",
    ),
    (
        "2024-01-01 10:10:00 UTC",
        "cart",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        1,
        "s1",
    ),
    (
        "2024-01-01 10:30:00 UTC",
        "purchase",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        1,
        "s1",
    ),
    ("2024-01-08 10:00:00 UTC", "view", 2, 20, "audio.speaker", None, 100.0, 1, "s2"),
    (
        "2024-01-02 02:00:00 UTC",
        "view",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        2,
        "s3",
    ),
    ("2024-01-02 03:00:00 UTC", "view", 2, 20, "audio.speaker", None, 100.0, 2, "s3"),
    ("2024-01-03 12:00:00 UTC", "cart", 3, None, None, None, 0.0, 3, None),
    ("2024-01-04 09:00:00 UTC", "view", 2, 20, "audio.speaker", None, 100.0, 4, "s4"),
    ("2024-01-04 09:10:00 UTC", "view", 2, 20, "audio.speaker", None, 100.0, 4, "s4"),
    (
        "2024-01-04 09:29:59 UTC",
        "purchase",
        2,
        20,
        "audio.speaker",
        None,
        100.0,
        4,
        "s4",
    ),
    (
        "2024-01-05 20:00:00 UTC",
        "view",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        None,
        5,
        "s5",
    ),
    (
        "2024-01-05 20:01:00 UTC",
        "cart",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        5,
        "s5",
    ),
    (
        "2024-01-05 20:02:00 UTC",
        "remove_from_cart",
        1,
        10,
        "home.kitchen.kettle",
        "acme",
        20.0,
        5,
        "s5",
    ),
]


def make_raw_log(
    spark: SparkSession, events: list[tuple] = EXAMPLE_EVENTS
) -> DataFrame:
    """Build a raw event log DataFrame. The default events cover five users whose features can be computed by hand."""
    rows = [(event_seq, *event) for event_seq, event in enumerate(events, start=1)]
    return create_small_table(spark, rows, to_ddl(_SCHEMAS["raw_events"]))


def make_event(**overrides: object) -> tuple:
    """Return a default view event with the given field overrides."""
    return tuple((dict(zip(EVENT_SCHEMA, EXAMPLE_EVENTS[0])) | overrides).values())


def write_synthetic_tables(output_dir: Path, rows: int | None = None) -> str:
    """Write all seven tables as Parquet, optionally limited to `rows` rows each, and return the output directory."""
    rng = random.Random(7)
    raw_events = _generate_events(rng, 500)
    tables = {
        "raw_events": [(3 * index, *row) for index, row in enumerate(raw_events)],
        "late_events": _generate_events(rng, 60, users=range(30, 50))
        + raw_events[:20] * 2,
        "export_lines": _generate_export_lines(rng, raw_events[:80]),
        "event_archive": _generate_archive(rng),
        "profile_archive": _generate_users(rng, PROFILE_SCHEMA, range(-3, 120)),
        "behavior_archive": _generate_users(rng, BEHAVIOR_SCHEMA, range(12, 135)),
        "holdout_scores": _generate_scores(rng),
    }
    for name, table_rows in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in _SCHEMAS[name].items()}
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(table_rows, len(table_rows))[:rows]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near a daylight saving time transition, drawn from a small set so ties are common."""
    offset = timedelta(minutes=30 * rng.randrange(150), seconds=-rng.randrange(2))
    return datetime(2025, 3, 8, tzinfo=UTC) + offset


def _generate_events(
    rng: random.Random, count: int, users: range = range(40)
) -> list[tuple]:
    def generate_event() -> tuple:
        return (
            (
                rng.choice(_INVALID_TIMESTAMPS)
                if rng.random() < 0.1
                else f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S} UTC"
            ),
            rng.choice(
                ["view"] * 9
                + ["cart"] * 2
                + ["purchase"] * 2
                + ["remove_from_cart", "View", "", None]
            ),
            rng.choice([*range(9), None]),
            rng.choice([0, 2**60, 2**60 + 1, 2**60 + 2, None]),
            rng.choice([None, ".".join(rng.choices(_NAMES, k=rng.randint(1, 4)))]),
            rng.choice([None, "", 'the "best", really', "x" * 3000, "acme "]),
            rng.choice(
                [
                    None,
                    math.nan,
                    0.0,
                    -0.0,
                    -4.5,
                    0.1,
                    0.1,
                    20.0,
                    400.0,
                    round(rng.uniform(1, 3000), 2),
                ]
            ),
            (
                CRAWLER_USER_ID
                if rng.random() < 0.35
                else rng.choice([*users, None, None])
            ),
            rng.choice(
                [None, "", "unknown_session", *[f"s{index}" for index in range(60)]]
            ),
        )

    events = [generate_event() for _ in range(count)]
    return events + rng.choices(events, k=count // 10) + [events[0]] * 12


def _generate_archive(rng: random.Random) -> list[tuple]:
    def to_archive_row(row: tuple) -> tuple:
        event_time = (
            None
            if rng.random() < 0.08
            else _generate_timestamp(rng)
            + timedelta(microseconds=rng.choice([0, 0, 250]))
        )
        return (event_time, *row[1:], *rng.choices([*_NAMES, None], k=3))

    events = [to_archive_row(row) for row in _generate_events(rng, 400)]
    return [
        (1000 * index - 5, *row)
        for index, row in enumerate(events + rng.choices(events, k=60))
    ]


def _generate_export_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(format_csv_field, row)) for row in events]
    lines += [
        HEADER,
        "",
        ",,,,,,,,",
        "cut off",
        lines[0] + ",more",
        ',view,1,2,"open,b,3,4,s',
        ",view, 1,2,a,b,3,4,s",
    ]
    lines += [
        ",view,9223372036854775808,2,a,b,3,4,s",
        ",view,1,2,a,b,1e999,4,s",
        ",view,+1,-2,a\\,#b,.5,4, s ",
    ]
    file_names = ("june 1+a=b%.csv", "2025.csv.gz", "été.csv", "007")
    return [
        (line_id, rng.choice(file_names), line) for line_id, line in enumerate(lines)
    ]


def _generate_users(
    rng: random.Random, schema: dict[str, str], user_ids: range
) -> list[tuple]:
    def generate_value(column: str) -> object:
        if column in ("hour_std", "zero_price_ratio"):
            return 0.1
        if schema[column] == "string":
            return rng.choice(
                [*_NAMES, f"rare{rng.randrange(1000)}", f"rare{rng.randrange(1000)}"]
            )
        if schema[column] == "int":
            return int(rng.random() < 0.3)
        if schema[column] == "bigint":
            return int(rng.paretovariate(1.2)) - 1
        return rng.choice(
            [
                0.0,
                0.0,
                -1.0,
                1.0,
                2.0,
                2.5,
                3.5,
                6.0,
                20.0,
                23.5,
                400.0,
                rng.lognormvariate(2, 3),
            ]
        )

    return [(user_id, *map(generate_value, list(schema)[1:])) for user_id in user_ids]


def _generate_scores(rng: random.Random) -> list[tuple]:
    def generate_score() -> float:
        return rng.choice(
            [
                0.0,
                0.5,
                1.0,
                rng.randrange(101) / 100,
                rng.randrange(101) / 100,
                rng.random(),
            ]
        )

    runs = [
        ("linear", "baseline"),
        ("linear", "event"),
        ("network", "category"),
        ("Linear", ""),
        ("émile", "event"),
    ]
    mixed_label_rows = [
        (user_id, *run, int(rng.random() < 0.3), generate_score())
        for run in runs
        for user_id in range(71)
    ]
    duplicate_run_rows = [
        (user_id, "linear", "category", *rest)
        for user_id, _, _, *rest in mixed_label_rows[:71]
    ]
    negative_rows = [
        (user_id, "boosted", "event", 0, generate_score() / 4) for user_id in range(9)
    ]
    tied_positive_rows = [
        (user_id, "boosted", "baseline", 1, 0.29) for user_id in range(4)
    ]
    return mixed_label_rows + duplicate_run_rows + negative_rows + tied_positive_rows
