"""Check that every deterministic query returns the same result as its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from aislewise.queries.catalog import all_queries
from tests.made_up_tables import write_synthetic_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    STATEMENTS,
    assert_same_table,
    run_sql,
    create_session,
)

SCENARIOS = ("sample_shop", "odd_rows_as_if_large", "empty_tables")
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}


def _assert_query_matches_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    assert_same_table(
        all_queries()[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, shop, odd_shop, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected comparisons, which run concurrently because each leaves most cores idle."""
    scenario_configs = {
        "sample_shop": ({}, shop),
        "odd_rows_as_if_large": (LARGE_DATA_SETTINGS | NON_DEFAULT_SETTINGS, odd_shop),
        "empty_tables": (
            NON_DEFAULT_SETTINGS,
            write_synthetic_tables(tmp_path_factory.mktemp("empty-shop"), rows=0),
        ),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected_cases:
        settings, data_dir = scenario_configs[case["scenario"]]
        session = create_session(spark, settings)
        futures[case["scenario"], case["name"]] = pool.submit(
            _assert_query_matches_sql, session, data_dir, case["name"]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(comparisons, scenario, name):
    comparisons[scenario, name].result()


def test_every_sql_statement_has_registered_query():
    assert set(STATEMENTS) <= set(all_queries())
