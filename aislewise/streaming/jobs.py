"""Streaming jobs that incrementally maintain an output table.

Each job directory contains `table` and `checkpoint`. Restarting a job with the same directory resumes from the
checkpoint with exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewise.audits.events import daily_quality
from aislewise.events.cleaning import (
    add_type_indicators,
    drop_incomplete_events,
    standardize_events,
)
from aislewise.exploration.funnels import session_stages
from aislewise.features.categories import add_smoothed_rates
from aislewise.schemas import USER
from aislewise.session import changed_settings, default_settings
from aislewise.sources.keyed_table import KeyedTable
from aislewise.streaming.inbox import BATCH_BYTES, read_inbox, replay_log
from aislewise.streaming.incremental import running_category_counts, running_profile
from aislewise.workspace import cached

Transform = Callable[[DataFrame], DataFrame]

# State never expires, so store it on disk with RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming transformation of incoming events and its output mode.

    `append` adds rows to a Parquet table, `update` upserts changed rows by `keys`, and `complete` overwrites the
    table with the full result. `finish` is applied to each micro-batch before the upsert or overwrite.
    """

    compute: Transform
    mode: Literal["append", "update", "complete"]
    keys: tuple[str, ...] = ()
    finish: Transform | None = None

    def start(
        self,
        spark: SparkSession,
        inbox_dir: str,
        job_dir: str,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Run indefinitely with a trigger `interval` (e.g. `1 minute`), or drain the inbox and stop.

        `state_partitions` defaults to the session's shuffle partition count. The first run fixes this value in the
        checkpoint, so choose it based on the expected long-term state size.
        """
        writer = (
            self.compute(read_inbox(spark, inbox_dir, batch_bytes))
            .writeStream.outputMode(self.mode)
            .option("checkpointLocation", f"{job_dir}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        if self.mode == "append":
            return writer.start(f"{job_dir}/table", format="parquet")
        # A streaming query copies the session config at startup, so temporary overrides are sufficient.
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with default_settings(spark, _STATE_STORE_DEFAULTS), changed_settings(
            spark, partition_settings
        ):
            return writer.foreachBatch(
                partial(self._store, self._table(spark, job_dir))
            ).start()

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        return (
            spark.read.parquet(f"{job_dir}/table")
            if self.mode == "append"
            else self._table(spark, job_dir).read()
        )

    def backfill(
        self, events: DataFrame, job_dir: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay an event log in batches, stopping the query after each batch and resuming from the checkpoint."""
        inbox_dir = f"{job_dir}/inbox"
        for _ in replay_log(events, inbox_dir, num_batches):
            self.start(events.sparkSession, inbox_dir, job_dir).awaitTermination()
        return self.read(events.sparkSession, job_dir)

    def _table(self, spark: SparkSession, job_dir: str) -> KeyedTable:
        return KeyedTable(spark, f"{job_dir}/table", self.keys)

    def _store(self, table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
        write = table.upsert if self.mode == "update" else table.replace
        if batch_id <= table.latest_version():
            # Already written before the restart. The batch must still run so that its state is committed.
            batch.write.format("noop").mode("append").save()
        elif self.finish:
            with cached(batch):
                write(self.finish(batch), batch_id)
        else:
            write(batch, batch_id)


def _clean_events(raw: DataFrame) -> DataFrame:
    return add_type_indicators(standardize_events(drop_incomplete_events(raw)))


def _compute_conversion_rates(counts: DataFrame) -> DataFrame:
    return add_smoothed_rates(counts).drop("cat_conversion_rate")


STREAM_JOBS = {
    "clean_events": StreamJob(_clean_events, "append"),
    "user_profile": StreamJob(running_profile, "update", (USER,)),
    "session_stages": StreamJob(session_stages, "update", ("user_session",)),
    "category_conversion": StreamJob(
        running_category_counts,
        "complete",
        ("category_level1",),
        _compute_conversion_rates,
    ),
    "daily_audit": StreamJob(daily_quality, "complete", ("event_day",)),
}
