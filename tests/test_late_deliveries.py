import math

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from aislewise.errors import InputError
from aislewise.events.cleaning import parse_event_time
from aislewise.events.duplicates import find_new_events
from aislewise.operators.joins import bloom_semi_join
from aislewise.plans import late_deliveries
from aislewise.sources.tables import write_table
from tests.made_up_tables import EXAMPLE_EVENTS, make_event, make_raw_log
from tests.support import with_row_counter, get_physical_plan, rows

NEW_VIEW = make_event(product_id=8)
NEW_USER = make_event(user_id=6)
INCOMPLETE = make_event(user_id=2, price=None)
DELIVERY = [
    NEW_VIEW,
    NEW_VIEW,
    NEW_USER,
    INCOMPLETE,
    make_event(user_id=2, price=math.nan),
    EXAMPLE_EVENTS[7],
    EXAMPLE_EVENTS[8],
]


@pytest.fixture
def stored(spark, tmp_path):
    def write_events(name, events):
        write_table(make_raw_log(spark, events), f"{tmp_path}/{name}.parquet")
        return f"{tmp_path}/{name}.parquet"

    return write_events


def test_merge_deduplicates_overlapping_and_repeated_deliveries(
    spark, stored, tmp_path
):
    store_path = f"{tmp_path}/store"
    late_deliveries.merge_delivery(
        spark, stored("log", EXAMPLE_EVENTS), store_path, origin="stored"
    )
    late_deliveries.merge_delivery(spark, stored("part", DELIVERY[:1]), store_path)
    for _ in range(2):
        merged_df = late_deliveries.merge_delivery(
            spark, stored("delivery", DELIVERY), store_path
        )
        assert merged_df.count() == 13 + 3
        assert set(rows(merged_df.filter("origin = 'late'").drop("origin"))) == {
            NEW_VIEW,
            NEW_USER,
            INCOMPLETE,
        }


def test_merge_accepts_compatible_schemas_but_rejects_parsed_timestamps(
    spark, stored, tmp_path
):
    store_path = f"{tmp_path}/store"
    late_deliveries.merge_delivery(spark, stored("log", EXAMPLE_EVENTS), store_path)
    write_table(
        make_raw_log(spark).withColumn("user_id", col("user_id").cast("int")),
        f"{tmp_path}/narrow.parquet",
    )
    write_table(
        make_raw_log(spark).withColumn("note", lit(1)), f"{tmp_path}/annotated.csv"
    )
    write_table(parse_event_time(make_raw_log(spark)), f"{tmp_path}/parsed.parquet")
    for name in ("narrow.parquet", "annotated.csv"):
        assert (
            late_deliveries.merge_delivery(
                spark, f"{tmp_path}/{name}", store_path
            ).count()
            == 13
        )
    with pytest.raises(InputError, match="column types"):
        late_deliveries.merge_delivery(spark, f"{tmp_path}/parsed.parquet", store_path)


def test_merge_reads_only_affected_date_partitions(spark, stored, tmp_path):
    store_path = f"{tmp_path}/store"
    late_deliveries.merge_delivery(
        spark,
        stored("log", [*EXAMPLE_EVENTS, make_event(event_time="soon")]),
        store_path,
    )
    # Corrupt an unrelated partition so that the merge fails if it reads those files.
    for file in tmp_path.glob("store/event_day=2024-01-04/*.parquet"):
        file.write_bytes(b"damaged")
    merged_df = late_deliveries.merge_delivery(
        spark,
        stored("late", [NEW_VIEW, make_event(), make_event(event_time="soon")]),
        store_path,
    )
    intact_df = spark.read.parquet(
        *(file for file in merged_df.inputFiles() if "2024-01-04" not in file)
    )
    assert intact_df.count() == 13 - 3 + 2


def test_event_log_is_scanned_once_and_filtered_before_shuffle(large):
    events_df, rows_read = with_row_counter(make_raw_log(large))
    assert rows(
        find_new_events(make_raw_log(large, [NEW_VIEW, make_event()]), events_df)
    ) == [NEW_VIEW]
    assert rows_read.value == len(EXAMPLE_EVENTS)

    filtered_df = bloom_semi_join(
        large.range(1_000_000), large.range(900_000, 1_200_000), xxhash64("id")
    )
    assert get_physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert filtered_df.selectExpr(
        "count_if(id >= 900000)", "count_if(id < 900000) < 100"
    ).first() == (100_000, True)
