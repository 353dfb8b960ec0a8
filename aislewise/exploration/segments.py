"""Add-to-cart and purchase rates by user segment.

`cart_share` is the share of a segment's users with at least one cart event, and `buyer_share` is the share who
purchased. Empty segments are omitted.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, lit, log1p, when

from aislewise.functions.numeric import flag, is_finite, right_closed_bin
from aislewise.functions.text import relabel
from aislewise.operators.correlation import correlate
from aislewise.operators.distributions import (
    box_plot_stats,
    letter_values,
    share_within_group,
    value_distribution,
)
from aislewise.operators.ordering import with_group_row_number, with_row_number
from aislewise.operators.quantiles import column_quantiles, exact_quantiles
from aislewise.operators.reshape import melt, union_with_source
from aislewise.schemas import LABEL, USER
from aislewise.workspace import materialize

PRICE_EDGES = (0, 20, 400, 2000, math.inf)
PRICE_SEGMENTS = ("Low", "Mid", "High", "Very High")
SESSION_LENGTH_EDGES = (0, 1, 2, 4, 6, math.inf)
DURATION_LEVELS = ("Shortest", "Shorter", "Longer", "Longest")
MIN_GROUP_USERS = 500
ENGAGEMENT_COLUMNS = (
    "total_views",
    "total_carts",
    "total_purchases",
    "total_events",
    "active_days",
    "high_activity",
    "cart_rate",
    "purchase_rate",
    "has_carted",
    "purchased",
)


def _user_count() -> Column:
    return count("*").alias("users")


def _cart_share() -> Column:
    return avg(flag(col("total_carts") > 0)).alias("cart_share")


def _buyer_share() -> Column:
    return avg(flag(col(LABEL) == 1)).alias("buyer_share")


def attach_label(behavior: DataFrame, profile: DataFrame) -> DataFrame:
    """Join the `purchased` label onto the behaviour table, dropping users without a profile."""
    return behavior.join(profile.select(USER, LABEL), USER)


def filter_valid_measure(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is non-null, finite and non-negative."""
    return df.filter((col(column) >= 0) & is_finite(col(column)))


def buyer_balance(profile: DataFrame) -> DataFrame:
    """Return the count and share of buyers and non-buyers."""
    return value_distribution(profile, LABEL, count="users")


def cart_use_by_outcome(profile: DataFrame) -> DataFrame:
    """Cross-tabulate users by purchase label and whether they have any cart events."""
    counts = profile.groupBy(
        when(col(LABEL) == 1, "Purchased")
        .otherwise("Not Purchased")
        .alias("purchase_group"),
        when(col("total_carts") > 0, "Has Cart")
        .otherwise("No Cart")
        .alias("cart_group"),
    ).agg(_user_count())
    group_users = expr("sum(users) OVER (PARTITION BY purchase_group)")
    return counts.withColumns(
        {
            "share_in_group": share_within_group("users", ["purchase_group"]),
            "group_share": group_users / counts.agg(F.sum("users")).scalar(),
        }
    )


def log_boxes_by_outcome(profile: DataFrame, behavior: DataFrame) -> DataFrame:
    """Compute box plot statistics of log1p-transformed views, price and session length, by purchase label."""
    profile_values = melt(
        profile, ["total_views", "avg_price"], keep=[LABEL], name="measure"
    )
    behavior_values = melt(
        attach_label(behavior, profile),
        ["avg_session_len"],
        keep=[LABEL],
        name="measure",
    )
    values = filter_valid_measure(
        profile_values.unionByName(materialize(behavior_values)), "value"
    )
    stats = box_plot_stats(
        values.withColumn("value", log1p("value")), "value", by=["measure", LABEL]
    )
    return stats.withColumnRenamed("value_count", "users")


def category_count_tails(profile: DataFrame) -> DataFrame:
    """Compute letter-value plot statistics of the number of categories visited, by purchase label."""
    return letter_values(profile, "num_categories", by=[LABEL]).withColumnRenamed(
        "value_count", "users"
    )


def shares_by_quantile_bin(
    profile: DataFrame,
    measures: Sequence[str] = ("total_views", "avg_price"),
    bins: int = 25,
) -> DataFrame:
    """Compute cart and buyer shares per quantile bin of each measure.

    Duplicate bin edges are dropped, so equal values always fall in the same bin.
    """
    quantiles = column_quantiles(
        profile, measures, [Fraction(step, bins) for step in range(bins + 1)]
    )

    def aggregate_by_bin(measure: str) -> DataFrame:
        edges = sorted(set(quantiles.get(measure, [0.0])))
        edges = edges if len(edges) > 1 else edges * 2
        return (
            profile.groupBy(right_closed_bin(col(measure), edges).alias("slot"))
            .agg(_user_count(), _cart_share(), _buyer_share())
            .filter("slot IS NOT NULL")
            .withColumn("edges", lit(edges))
        )

    shares = union_with_source(
        {measure: aggregate_by_bin(measure) for measure in measures}, "measure"
    )
    return with_group_row_number(shares, ["slot"], by=["measure"]).selectExpr(
        "measure",
        "position - 1 AS bin_id",
        "edges[slot] AS lower_edge",
        "edges[slot + 1] AS upper_edge",
        "users",
        "cart_share",
        "buyer_share",
    )


def shares_by_price_segment(profile: DataFrame) -> DataFrame:
    """Compute cart and buyer shares per `avg_price` bin. A value on an edge falls in the lower bin."""
    bin_id = right_closed_bin(col("avg_price"), PRICE_EDGES)
    segment = relabel(col("bin_id"), dict(enumerate(PRICE_SEGMENTS)))
    return (
        filter_valid_measure(profile, "avg_price")
        .groupBy(bin_id.alias("bin_id"))
        .agg(_user_count(), _cart_share(), _buyer_share())
        .select(
            "bin_id", segment.alias("segment"), "users", "cart_share", "buyer_share"
        )
    )


def shares_by_session_length(profile: DataFrame, behavior: DataFrame) -> DataFrame:
    """Compute buyer share and median session length, binned by average events per session."""
    length = col("avg_session_len")
    labelled = filter_valid_measure(attach_label(behavior, profile), "avg_session_len")
    binned = materialize(
        labelled.select(
            right_closed_bin(length, SESSION_LENGTH_EDGES).alias("bin_id"),
            length,
            LABEL,
        )
    )
    medians = exact_quantiles(binned, "avg_session_len", [0.5], by=["bin_id"])
    shares = binned.groupBy("bin_id").agg(_user_count(), _buyer_share())
    return shares.join(
        medians.selectExpr("bin_id", "quantiles[0] AS median_session_len"), "bin_id"
    )


def shares_by_level(
    profile: DataFrame, column: str, min_users: int = MIN_GROUP_USERS
) -> DataFrame:
    """Compute cart and buyer shares per distinct value of a count column.

    `is_supported` flags groups with a reliable sample size of at least `min_users`.
    """
    shares = profile.groupBy(column).agg(_user_count(), _cart_share(), _buyer_share())
    return shares.withColumn("is_supported", col("users") >= min_users)


def shares_by_hour(profile: DataFrame) -> DataFrame:
    """Compute buyer share by average hour of activity, rounded half to even."""
    hour = bround("avg_hour")
    return (
        profile.filter(hour.between(0, 23))
        .groupBy(hour.cast("int").alias("hour_bin"))
        .agg(_user_count(), _buyer_share())
    )


def shares_by_duration_quartile(profile: DataFrame, behavior: DataFrame) -> DataFrame:
    """Compute buyer share and median active duration per duration quartile.

    So many users have a duration of 0 that value-based quartiles would have duplicate edges. Users are instead ranked
    by duration and user id, then split into four equal-sized groups.
    """
    labelled = filter_valid_measure(attach_label(behavior, profile), "active_duration")
    ranked = with_row_number(
        labelled.select(USER, LABEL, "active_duration"),
        ["active_duration", USER],
        "r",
        total="n",
    )
    binned = ranked.withColumn(
        "quartile", expr("int(greatest(ceil(try_divide(4 * (r - 1), n - 1)) - 1, 0))")
    )
    # Ranks within a quartile are consecutive, so its median is the average value at the middle one or two ranks.
    first_rank = expr("if(quartile = 0, 1, (quartile * (n - 1)) div 4 + 2)")
    last_rank = expr("((quartile + 1) * (n - 1)) div 4 + 1")
    is_median_rank = F.abs(2 * col("r") - first_rank - last_rank) <= 1
    level = relabel(col("quartile"), dict(enumerate(DURATION_LEVELS)))
    return binned.groupBy("quartile").agg(
        level.alias("duration_level"),
        _user_count(),
        _buyer_share(),
        avg(when(is_median_rank, col("active_duration"))).alias(
            "median_active_duration"
        ),
    )


def engagement_matrix(profile: DataFrame) -> DataFrame:
    """Compute correlations between the activity, engagement and label columns, one row per ordered pair."""
    return correlate(profile, ENGAGEMENT_COLUMNS).to_table(profile.sparkSession)
