"""Streaming file source for the inbox, the landing directory for raw event Parquet files."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from aislewise.schemas import ARRIVAL_POSITION, EVENT_SCHEMA, to_ddl

INBOX_SCHEMA = {ARRIVAL_POSITION: "bigint", **EVENT_SCHEMA}
BATCH_BYTES = 64 * 2**30


def read_inbox(
    spark: SparkSession, inbox_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read incoming events as a stream. A backlog is processed in micro-batches of about `batch_bytes`."""
    return (
        spark.readStream.schema(to_ddl(INBOX_SCHEMA))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox_dir)
    )


def replay_log(
    events: DataFrame, inbox_dir: str, num_batches: int = 3
) -> Iterator[int]:
    """Replay a full event log into the inbox in arrival order, yielding the batch number after each write."""
    position = col(ARRIVAL_POSITION)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        events.agg(percentile_approx(position, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for batch_number, (lower, upper) in enumerate(
        pairwise([None, *(boundaries or []), None]), start=1
    ):
        batch = events if lower is None else events.filter(position > lower)
        batch = batch if upper is None else batch.filter(position <= upper)
        batch.select(*INBOX_SCHEMA).write.mode("append").parquet(inbox_dir)
        yield batch_number
