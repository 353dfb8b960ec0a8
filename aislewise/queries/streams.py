"""Queries that replay raw events through a streaming job in several batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.tables import load
from aislewise.streaming.jobs import STREAM_JOBS
from aislewise.workspace import new_scratch_path


def _backfill(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return STREAM_JOBS[job].backfill(
        load(spark, data_dir, "raw_events"), new_scratch_path(spark, "stream")
    )


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete events with parsed timestamps, default values, category levels and event type flags."""
    return _backfill(spark, data_dir, "clean_events")


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-column user profile table."""
    return _backfill(spark, data_dir, "user_profile")


def stream_session_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stages reached by each session."""
    return _backfill(spark, data_dir, "session_stages")


def stream_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed conversion rates per category, computed from deduplicated events."""
    return _backfill(spark, data_dir, "category_conversion")


def stream_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality metrics based on event time."""
    return _backfill(spark, data_dir, "daily_audit")
