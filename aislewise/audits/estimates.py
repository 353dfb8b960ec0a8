"""Approximate audits for very large tables. Tasks shuffle fixed-size sketches instead of keys or values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from aislewise.events.cleaning import event_timestamp, is_type
from aislewise.functions.numeric import nan_to_null
from aislewise.functions.times import utc_date
from aislewise.operators.ordering import top_n_rows
from aislewise.operators.reshape import melt
from aislewise.schemas import USER

CAP_AND_QUARTILE_PERCENTILES = (1, 25, 50, 75, 99)

# 2^15 registers give distinct counts a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# The rank error of a quantile estimate is at most 1/10,000 of the row count.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a key's count is below 1/30,000 of the row count.
_MAX_ITEMS_TRACKED = 90_000
_MERGE_GROUPS = 512


def estimate_event_volume(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users, sessions, products and buyers, per UTC day and overall (`all`)."""
    distinct_columns = {
        "users": col(USER),
        "sessions": col("user_session"),
        "products": col("product_id"),
        "buyers": when(is_type("purchase"), col(USER)),
    }
    daily = events.groupBy(utc_date(event_timestamp(events)).alias("day")).agg(
        count("*").alias("events"),
        *[
            _distinct_sketch(value).alias(name)
            for name, value in distinct_columns.items()
        ],
    )
    zero_count_df = events.sparkSession.range(1).toDF("events")
    return (
        daily.unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn(
            "period",
            explode(array_compact(array(col("day").cast("string"), lit("all")))),
        )
        .groupBy("period")
        .agg(
            F.sum("events").alias("events"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
    )


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = CAP_AND_QUARTILE_PERCENTILES,
) -> DataFrame:
    """Estimate quantiles in a single scan, returning one row per column and percentile."""
    value = nan_to_null(col("value"))
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        melt(df, columns)
        .groupBy("column_name")
        .agg(count(value).alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .select(
            "column_name",
            "percent",
            "value_count",
            get("estimates", "index").alias("estimate"),
        )
    )


def estimate_top_users(events: DataFrame, limit: int = 10) -> DataFrame:
    """Find the most active users with a frequent-items sketch, then count only their events in a second scan."""
    users = events.select(USER).filter(col(USER).isNotNull())
    total_events = users.count()
    candidates = _find_frequent_users(users, limit) if total_events else set()
    if len(candidates) < limit:
        # Too few users exceed the sketch's error bound, so pad the candidates with the smallest user ids.
        candidates.update(
            row[USER] for row in users.distinct().orderBy(USER).take(limit)
        )
    counts = (
        users.filter(col(USER).isin(candidates))
        .groupBy(USER)
        .agg(count("*").alias("events"))
    )
    return top_n_rows(counts, [desc("events"), USER], limit).select(
        "position",
        USER,
        "events",
        lit(total_events).cast("bigint").alias("total_events"),
    )


def _find_frequent_users(users: DataFrame, limit: int) -> set[int]:
    """Return the approximate top user ids. Sketches are large, so merge them in groups before the single-task merge."""
    sketches = users.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(expr(f"approx_top_k_accumulate({USER}, {_MAX_ITEMS_TRACKED}) AS sketch"))
    top_users = sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {limit}).item"
    )
    return set(top_users.first()[0])
