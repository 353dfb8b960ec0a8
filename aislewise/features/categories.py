"""View-to-purchase conversion rates per top-level category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from aislewise.events.cleaning import is_type
from aislewise.functions.numeric import eps_ratio, flag
from aislewise.operators.quantiles import column_quantiles
from aislewise.workspace import materialize

PRIOR_VIEWS = 20
HIGH_CONVERSION_QUANTILE = 0.75


def category_counts(events: DataFrame) -> DataFrame:
    """Count views and purchases per `category_level1`. Expects deduplicated batch or streaming events."""
    return events.groupBy("category_level1").agg(
        count_if(is_type("view")).alias("cat_view_count"),
        count_if(is_type("purchase")).alias("cat_purchase_count"),
    )


def add_smoothed_rates(
    counts: DataFrame, prior_views: float = PRIOR_VIEWS
) -> DataFrame:
    """Add raw and smoothed conversion rates, dropping categories with no views.

    Smoothing adds `prior_views` pseudo-views at the global conversion rate to each category, so that a small sample,
    such as three views and one purchase, does not rank highest.
    """
    views = col("cat_view_count")
    purchases = col("cat_purchase_count")
    global_rate = (
        counts.agg(eps_ratio(F.sum(purchases), F.sum(views))).first()[0] or 0.0
    )
    return counts.filter(views > 0).withColumns(
        {
            "cat_conversion_rate": eps_ratio(purchases, views),
            "cat_conversion_rate_smooth": (purchases + prior_views * global_rate)
            / (views + prior_views),
        }
    )


def conversion_by_category(
    events: DataFrame,
    prior_views: float = PRIOR_VIEWS,
    high_quantile: float = HIGH_CONVERSION_QUANTILE,
) -> DataFrame:
    """Compute counts and conversion rates per viewed category from deduplicated events.

    Categories whose smoothed rate is at or above the `high_quantile` quantile are flagged as high conversion.
    """
    rates = add_smoothed_rates(materialize(category_counts(events)), prior_views)
    rate_column = "cat_conversion_rate_smooth"
    (threshold,) = column_quantiles(rates, [rate_column], [high_quantile]).get(
        rate_column, [None]
    )
    return rates.withColumn(
        "is_high_conversion_category", flag(col(rate_column) >= threshold)
    )
