"""Session-level conversion funnel from view to cart to purchase.

Sessions are keyed by `user_session` alone, even if they span several users. The order of stages is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from aislewise.events.cleaning import (
    FUNNEL_TYPES,
    filter_events,
    is_type,
    parse_event_time,
)
from aislewise.operators.distributions import share_within_group

OUTCOMES = ("cart_and_purchase", "cart_only", "purchase_only", "neither")


def session_stages(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming funnel events into each session's event count, time range, stages and outcome."""
    outcome = (
        when(~col("has_view"), "no_view")
        .when(col("has_cart") & col("has_purchase"), "cart_and_purchase")
        .when(col("has_cart"), "cart_only")
        .when(col("has_purchase"), "purchase_only")
        .otherwise("neither")
    )
    return (
        parse_event_time(filter_events(events, FUNNEL_TYPES))
        .filter(col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *[bool_or(is_type(stage)).alias(f"has_{stage}") for stage in FUNNEL_TYPES],
        )
        .withColumn("outcome", outcome)
    )


def funnel_totals(events: DataFrame) -> DataFrame:
    """Return one row with the total, counts per outcome and conversion rate of sessions that have a view."""
    return (
        session_stages(events)
        .filter("has_view")
        .agg(
            count("*").alias("sessions"),
            *[count_if(col("outcome") == name).alias(name) for name in OUTCOMES],
        )
        .withColumn(
            "conversion",
            expr("try_divide(cart_and_purchase + purchase_only, sessions)"),
        )
    )


def flows_between_stages(totals: DataFrame) -> DataFrame:
    """Unpivot `funnel_totals` into the five funnel diagram edges, each with its share of the source stage."""
    edges = totals.selectExpr("""stack(5,
            'View', 'Cart', cart_and_purchase + cart_only,
            'View', 'Purchase', purchase_only,
            'View', 'Exit without action', neither,
            'Cart', 'Purchase', cart_and_purchase,
            'Cart', 'Cart drop-off', cart_only
        ) AS (source, target, sessions)""")
    return edges.withColumn(
        "share_of_source", share_within_group("sessions", ["source"])
    )
