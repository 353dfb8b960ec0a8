"""Test exact deduplication against a pure-Python reference, for both heavy hitters and infrequent keys."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from aislewise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_frequent_candidates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents,
    check_and_count_retained_rows,
    generate_text,
)
from tests.support import largest_partition_share, get_physical_plan

LONG_TEXT = generate_text(1, 200_000)
TEXTS = [
    "a b",
    "ab",
    "a\tb",
    "a\xa0b",
    "A b",
    "é  x",
    "é\v\fx",
    LONG_TEXT,
    f"{LONG_TEXT}\n",
    f"{LONG_TEXT}.",
]
HOT_KEY_TEXTS = [*["hot copy"] * 30, "hot  copy", "hot\r\ncopy"]
ROWS = [
    *enumerate(TEXTS + HOT_KEY_TEXTS),
    (40, "hot  copy"),
    (None, "a b"),
    *EDGE_CASE_ROWS,
]


def groups():
    by_text = defaultdict(list)
    for row in ROWS:
        by_text[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    for text, rows in by_text.items():
        yield text, sorted(
            rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    expected = Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, rows in groups()
        for rank, (doc_id, _) in enumerate(rows)
    )
    assert (
        count_rows(find_exact_duplicate_groups(make_documents(spark, ROWS), counters))
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_keeps_one_row_per_normalized_text(request, session):
    documents = make_documents(request.getfixturevalue(session), ROWS)
    assert check_and_count_retained_rows(
        drop_exact_duplicates(documents, 3), documents
    ) == Counter(rows[0] for _, rows in groups())


@pytest.mark.parametrize("partitions", [1, 70])
def test_summary_includes_all_heavy_hitters_within_counter_limit(spark, partitions):
    value = expr("CASE WHEN id < 601 THEN -2 WHEN id % 3 = 0 THEN -1 ELSE id END")
    summary = find_frequent_candidates(
        spark.range(0, 6000, numPartitions=partitions), value, counters=9
    ).collect()
    assert {-1, -2} <= {row.candidate for row in summary} and len(summary) <= 9


def test_hot_key_does_not_cause_partition_skew(large):
    documents = large.range(0, 4000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(id % 2 * id) AS text"
    )
    duplicate_groups = find_exact_duplicate_groups(documents, counters=16)
    assert largest_partition_share(duplicate_groups) < 0.15
    assert not re.search("Python|Arrow", get_physical_plan(duplicate_groups))


def test_handles_empty_input(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).collect() == []
