"""Stateful streaming versions of batch computations that need the full event log.

Arbitrarily late events are counted, so there is no watermark and state never expires. State keys are fine-grained
instead, so no single entry grows with the activity of a user, session or category.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, sha2, struct, to_json, unhex

from aislewise.events.cleaning import (
    fill_event_defaults,
    filter_events,
    normalize_price,
    split_category_path,
)
from aislewise.features.categories import category_counts
from aislewise.features.profile import (
    mergeable_aggregates,
    profile_events,
    with_derived_columns,
)
from aislewise.operators.vectors import Batches
from aislewise.schemas import EVENT_COLUMNS, PROFILE_SCHEMA, USER


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row exactly once over the lifetime of the stream.

    Streaming deduplication has no map-side combine, so all copies of a hot row would be shuffled to one task.
    Each Arrow batch is deduplicated before the shuffle to limit this skew.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def running_profile(raw: DataFrame) -> DataFrame:
    """Compute user profiles incrementally, deduplicating products and categories per user for exact distinct counts."""
    events = profile_events(raw)
    items = events.unpivot(
        USER, ["category_id", "product_id"], "novelty", "item"
    ).filter("item IS NOT NULL")
    first_occurrences = deduplicate_stream(items).drop("item")
    totals = (
        events.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy(USER)
        .agg(
            *mergeable_aggregates(),
            count_if(col("novelty") == "category_id").alias("num_categories"),
            count_if(col("novelty") == "product_id").alias("num_products"),
        )
    )
    return with_derived_columns(totals).select(*PROFILE_SCHEMA)


def running_category_counts(raw: DataFrame) -> DataFrame:
    """Count views and purchases per top-level category, deduplicating events by their SHA-256 digest."""
    # Adding 0.0 normalizes -0.0, which is the same price as 0.0 but would serialize and hash differently.
    events = normalize_price(filter_events(raw, ["view", "purchase"])).withColumn(
        "price", col("price") + 0.0
    )
    hashed = events.withColumn(
        "digest", unhex(sha2(to_json(struct(*EVENT_COLUMNS)), 256))
    )
    categorised = split_category_path(fill_event_defaults(hashed))
    return category_counts(
        deduplicate_stream(
            categorised.select("digest", "category_level1", "event_type")
        )
    )
