"""Event deduplication.

Events have no primary key. Two rows are duplicates if all their data columns match under null-safe equality, with
NaN prices treated as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from aislewise.errors import InputError
from aislewise.events.cleaning import normalize_price
from aislewise.operators.joins import bloom_semi_join, null_safe_join
from aislewise.schemas import EVENT_COLUMNS, STORED_POSITION


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the distinct events, keeping only the nine raw log columns."""
    return normalize_price(events.select(*EVENT_COLUMNS)).distinct()


def keep_first_occurrences(
    events: DataFrame, order_column: str = STORED_POSITION
) -> DataFrame:
    """Deduplicate on all columns except `order_column`, keeping the first row and counting occurrences in `copies`."""
    data_columns = [name for name in events.columns if name != order_column]
    return (
        normalize_price(events)
        .groupBy(*data_columns)
        .agg(F.min(order_column).alias(order_column), count("*").alias("copies"))
        .select(order_column, *data_columns, "copies")
    )


def find_new_events(batch: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the distinct events in an incoming batch that are not already in the log.

    A Bloom filter built from the batch prefilters the log. Only the candidate matches are shuffled, and those are
    compared on all event columns.
    """
    incoming = deduplicate_events(batch)
    if incoming.dtypes != deduplicate_events(event_log).dtypes:
        raise InputError(
            "The delivery and the log differ in their column types, so their events cannot be compared."
        )
    candidates = bloom_semi_join(
        normalize_price(event_log), normalize_price(batch), xxhash64(*EVENT_COLUMNS)
    )
    return null_safe_join(
        incoming, deduplicate_events(candidates), EVENT_COLUMNS, "left_anti"
    )
