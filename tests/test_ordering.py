import hashlib
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc

from aislewise.operators.ordering import (
    count_order_violations,
    sample_rows,
    top_n_rows,
    with_lag,
    with_row_number,
    with_running_totals,
)
from aislewise.operators.small_tables import create_small_table
from tests.support import (
    largest_partition_share,
    with_row_counter,
    rows,
    create_session,
)

SCHEMA = "id int, team string, weight int, note string"


@pytest.fixture(scope="module")
def records():
    """Generate skewed records: one team has about half of the rows, and some rows have a null team."""
    rng = random.Random(3)
    teams = ["big"] * 4 + [None, "a", "b", "z"]
    return [
        (n, rng.choice(teams), rng.randrange(5), rng.choice([None, f"n{n}"]))
        for n in range(400)
    ]


def groups(records, by):
    keys = {record[1] for record in records} if by else [None]
    return [
        [record for record in records if not by or record[1] == key] for key in keys
    ]


@pytest.mark.parametrize(
    ("by", "spread"), [(["team"], False), (["team"], True), ([], True)]
)
def test_running_totals(large, records, by, spread):
    expected = []
    for group in groups(records[::-1], by):
        running_totals = list(accumulate(record[2] for record in group))
        expected += [
            (*record, total, running_totals[-1])
            for record, total in zip(group, running_totals)
        ]
    result_df = with_running_totals(
        create_small_table(large, records, SCHEMA),
        by,
        [desc("id")],
        ["weight"],
        spread=spread,
    )
    assert rows(result_df) == sorted(expected)


@pytest.mark.parametrize(
    ("by", "spread"), [(["team"], False), (["team"], True), ([], True)]
)
def test_lag_crosses_partition_boundaries_and_preserves_nulls(
    large, records, by, spread
):
    expected = []
    for group in groups(records, by):
        expected += [
            (*record, prev_note)
            for record, prev_note in zip(
                group, [None, *(record[3] for record in group)]
            )
        ]
    result_df = with_lag(
        create_small_table(large, records, SCHEMA),
        by,
        ["id"],
        "note",
        "before",
        spread=spread,
    )
    assert rows(result_df) == sorted(expected)


def test_skewed_group_is_distributed_across_partitions(large, records):
    result_df = with_running_totals(
        create_small_table(large, records, SCHEMA),
        ["team"],
        ["id"],
        ["weight"],
        spread=True,
    )
    assert largest_partition_share(result_df) < 0.2


def test_row_numbers_and_output_follow_sort_order(large, records):
    order_by = [asc_nulls_last("team"), desc("id")]
    actual = with_row_number(
        create_small_table(large, records, SCHEMA), order_by, "n", total="size"
    ).collect()
    expected = sorted(
        records, key=lambda record: (record[1] is None, record[1], -record[0])
    )
    assert [tuple(row) for row in actual] == [
        (*record, n, 400) for n, record in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("trim_limit", ["1000", "2"])
def test_top_rows_per_group(spark, records, trim_limit):
    session = create_session(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trim_limit}
    )
    result_df = top_n_rows(
        create_small_table(session, records, SCHEMA), [desc("id")], 3, by=["team"]
    )
    expected = [
        (*row, n)
        for group in groups(records[::-1], ["team"])
        for n, row in enumerate(group[:3], start=1)
    ]
    assert rows(result_df) == sorted(expected)


def test_sample_depends_only_on_key_and_seed(spark, records):
    df = create_small_table(spark, records, SCHEMA).repartition(5)
    expected = sorted(
        range(400), key=lambda key: hashlib.md5(f"9:{key}".encode()).hexdigest()
    )[:20]
    assert [
        row.id
        for row in sample_rows(df, "id", 20, seed=9).orderBy("position").collect()
    ] == expected


def test_counts_order_violations_across_position_gaps_in_one_scan(large):
    rng = random.Random(4)
    positions = {
        rng.choice([-1, 1]) * rng.getrandbits(bits)
        for bits in range(1, 64)
        for _ in range(8)
    }
    sorted_records = [(position, rng.randrange(9)) for position in sorted(positions)]
    df, rows_read = with_row_counter(
        create_small_table(
            large, sorted_records, "position long, value int"
        ).repartition(5)
    )
    violations_df = count_order_violations(df, "position", col("value"))
    assert rows_read.value == 0
    assert violations_df.first().descents == sum(
        curr[1] < prev[1] for prev, curr in pairwise(sorted_records)
    )
    assert rows_read.value == len(sorted_records)
