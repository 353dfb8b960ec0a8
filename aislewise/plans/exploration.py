"""Exploratory data analysis job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.exploration import funnels, segments
from aislewise.operators.reshape import union_with_source
from aislewise.session import run_concurrently
from aislewise.sources.tables import read_events, read_users, write_table


def explore(
    spark: SparkSession, events: str, profile: str, behavior: str, output: str
) -> DataFrame:
    """Write all exploratory analysis tables and return their names, row counts and column counts."""
    events_df = read_events(spark, events)
    profile_df = read_users(spark, profile)
    behavior_df = read_users(spark, behavior)
    builders = {
        "class_balance": partial(segments.buyer_balance, profile_df),
        "cart_by_purchase": partial(segments.cart_use_by_outcome, profile_df),
        "session_funnel": partial(funnels.funnel_totals, events_df),
        "box_summary_by_outcome": partial(
            segments.log_boxes_by_outcome, profile_df, behavior_df
        ),
        "category_letter_values": partial(segments.category_count_tails, profile_df),
        "rates_by_quantile_bin": partial(segments.shares_by_quantile_bin, profile_df),
        "rates_by_session_length": partial(
            segments.shares_by_session_length, profile_df, behavior_df
        ),
        "rates_by_duration_quartile": partial(
            segments.shares_by_duration_quartile, profile_df, behavior_df
        ),
        "engagement_correlations": partial(segments.engagement_matrix, profile_df),
        "rates_by_price_segment": partial(segments.shares_by_price_segment, profile_df),
        "rates_by_category_count": partial(
            segments.shares_by_level, profile_df, "num_categories"
        ),
        "rates_by_hour": partial(segments.shares_by_hour, profile_df),
    }

    def build_and_write(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_table(build(), f"{output}/{name}.parquet")

    tables = run_concurrently(
        spark,
        {
            name: partial(build_and_write, name, build)
            for name, build in builders.items()
        },
    )
    tables["funnel_flows"] = build_and_write(
        "funnel_flows", partial(funnels.flows_between_stages, tables["session_funnel"])
    )
    table_sizes = {
        name: df.selectExpr(
            "count(*) AS row_count", f"{len(df.columns)} AS column_count"
        )
        for name, df in tables.items()
    }
    return union_with_source(table_sizes, "table_name")
