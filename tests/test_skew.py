import pytest
from pyspark.sql.functions import col, lit

from aislewise.operators.skew import LookupTable, split_by_skew
from aislewise.operators.small_tables import create_small_table
from aislewise.session import HEAVY_KEY_ROWS_CONF
from tests.support import (
    LARGE_DATA_SETTINGS,
    largest_partition_share,
    rows,
    create_session,
)


def make_skewed_facts(session):
    """Build a fact table where key 0 has a third of the rows, null about a tenth, and other keys up to three each."""
    return session.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id div 3 END AS key"
    )


def test_split_by_skew_assigns_each_row_exactly_once(large):
    non_skewed, skewed = split_by_skew(make_skewed_facts(large), "key")
    assert (non_skewed.heavy, skewed.heavy) == (False, True)
    assert {row.key for row in skewed.rows.collect()} == {0, None}
    assert rows(non_skewed.rows.union(skewed.rows)) == rows(make_skewed_facts(large))
    assert largest_partition_share(non_skewed.rows) < 0.2


def test_returns_single_split_when_no_key_exceeds_skew_threshold(spark):
    assert [
        split.heavy for split in split_by_skew(make_skewed_facts(spark), "key")
    ] == [False]


@pytest.mark.parametrize(
    "settings",
    [{}, LARGE_DATA_SETTINGS, LARGE_DATA_SETTINGS | {HEAVY_KEY_ROWS_CONF: "5000"}],
    ids=["broadcast", "split", "shuffled"],
)
def test_all_lookup_join_strategies_return_same_rows(spark, settings):
    session = create_session(spark, settings)
    entries = {None: "null", **{key: f"v{key}" for key in range(0, 1000, 2)}}
    lookup = LookupTable(
        create_small_table(session, entries.items(), "key bigint, label string"),
        ["key"],
    )
    assert lookup.is_small == (not settings)
    fact_rows = rows(make_skewed_facts(session))
    assert rows(lookup.attach_to(make_skewed_facts(session))) == [
        (row_id, key, entries.get(key)) for row_id, key in fact_rows
    ]
    assert rows(lookup.attach_to(make_skewed_facts(session), "left_semi")) == [
        row for row in fact_rows if row[1] in entries
    ]


def test_non_broadcast_lookup_distributes_skewed_key_across_partitions(large):
    lookup = LookupTable(
        large.range(1000).select(col("id").alias("key"), lit(1).alias("one")), ["key"]
    )
    assert largest_partition_share(lookup.attach_to(make_skewed_facts(large))) < 0.2
