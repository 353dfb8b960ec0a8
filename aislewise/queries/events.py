"""Queries that ingest, clean and merge events."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.events.cleaning import category_value_counts, count_category_codes
from aislewise.events.duplicates import keep_first_occurrences
from aislewise.features.behavior import gaps_between_events
from aislewise.plans import event_log, late_deliveries
from aislewise.sources.exports import write_export_files
from aislewise.sources.tables import load, table_path
from aislewise.workspace import new_scratch_path


def ingest_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived exports to CSV files and ingest them as typed events, with malformed lines in `bad_line`."""
    scratch_dir = new_scratch_path(spark, "ingest")
    write_export_files(load(spark, data_dir, "export_lines"), f"{scratch_dir}/exports")
    return event_log.ingest_exports(spark, f"{scratch_dir}/exports", scratch_dir)


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw events and order them by user and timestamp.

    Cleaning parses timestamps, fills defaults, derives category levels and collapses rare category values.
    """
    output_path = table_path(new_scratch_path(spark, "clean"), "events")
    return event_log.clean_log(spark, table_path(data_dir, "raw_events"), output_path)


def rare_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per category value and flag the rare values that cleaning replaces with `other`."""
    return category_value_counts(
        count_category_codes(load(spark, data_dir, "raw_events"))
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived events, returning the first occurrence of each with its occurrence count."""
    return keep_first_occurrences(load(spark, data_dir, "event_archive"))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's previous event timestamp and the elapsed time in seconds."""
    return gaps_between_events(load(spark, data_dir, "event_archive"))


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events into the stored event log and return the deduplicated result."""
    store_path = new_scratch_path(spark, "event-store")
    late_deliveries.merge_delivery(
        spark, table_path(data_dir, "raw_events"), store_path, origin="stored"
    )
    return late_deliveries.merge_delivery(
        spark, table_path(data_dir, "late_events"), store_path
    )
