from aislewise.exploration import funnels, segments
from aislewise.operators.small_tables import create_small_table
from aislewise.plans.exploration import explore
from aislewise.sources.tables import load, table_path
from tests.made_up_tables import make_raw_log
from tests.support import STATEMENTS, assert_same_table, rows, run_sql


def make_users(spark, column, values):
    records = [(user_id, 0, 0, float(value)) for user_id, value in enumerate(values)]
    return create_small_table(
        spark, records, f"user_id int, purchased int, total_carts int, {column} double"
    )


def test_funnel_totals_match_hand_computed_values(spark):
    assert funnels.funnel_totals(make_raw_log(spark)).first() == (5, 1, 1, 1, 2, 0.4)


def test_hour_bins_round_half_to_even(spark):
    shares_df = segments.shares_by_hour(
        make_users(spark, "avg_hour", [2.5, 1.5, 3.5, 23.5, -0.5])
    )
    assert rows(shares_df.select("hour_bin", "users")) == [(0, 1), (2, 2), (4, 1)]


def test_tied_durations_are_split_across_quartiles(spark):
    users_df = make_users(spark, "active_duration", [0] * 6)
    quartiles_df = segments.shares_by_duration_quartile(
        users_df, users_df.drop("purchased")
    )
    assert rows(quartiles_df.select("quartile", "users")) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_equal_values_form_one_bin(spark):
    bins_df = segments.shares_by_quantile_bin(make_users(spark, "x", [3] * 5), ["x"])
    assert rows(bins_df.select("bin_id", "lower_edge", "upper_edge", "users")) == [
        (0, 3.0, 3.0, 5)
    ]


def test_explore_writes_every_listed_table(spark, odd_shop, tmp_path):
    input_paths = [
        table_path(odd_shop, name)
        for name in ("event_archive", "profile_archive", "behavior_archive")
    ]
    table_summaries = explore(spark, *input_paths, str(tmp_path)).collect()
    assert len(table_summaries) == 13
    for name, row_count, column_count in table_summaries:
        expected = run_sql(STATEMENTS[name], odd_shop)
        assert (row_count, column_count) == expected.shape
        assert_same_table(load(spark, str(tmp_path), name), expected)
