"""Jobs that merge late-arriving events into stored tables. Each is idempotent and safe to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislewise.events.cleaning import drop_incomplete_events, event_timestamp
from aislewise.events.duplicates import deduplicate_events, find_new_events
from aislewise.features.profile import user_profile
from aislewise.functions.times import utc_date
from aislewise.operators.skew import LookupTable
from aislewise.schemas import EVENT_COLUMNS, USER
from aislewise.sources.files import list_folder
from aislewise.sources.keyed_table import KeyedTable
from aislewise.sources.tables import read_events
from aislewise.workspace import materialize

_DAY = "event_day"


def merge_delivery(
    spark: SparkSession, delivery: str, store: str, *, origin: str = "late"
) -> DataFrame:
    """Append a delivery's new events to a Parquet table, tagged with `origin`, and return the table.

    The first delivery creates the table. It is append-only and partitioned by UTC event date, so later deliveries
    read only the affected partitions.
    """
    events_df = read_events(spark, delivery)
    event_date = utc_date(event_timestamp(events_df)).alias(_DAY)
    if any(list_folder(spark, store)):
        affected_dates = [
            row[_DAY]
            for row in events_df.select(event_date).dropna().distinct().collect()
        ]
        partition_date = col(_DAY).cast("date")
        new_events_df = find_new_events(
            events_df,
            spark.read.parquet(store).filter(
                partition_date.isin(affected_dates) | partition_date.isNull()
            ),
        )
    else:
        new_events_df = deduplicate_events(events_df)
    tagged_df = new_events_df.select("*", lit(origin).alias("origin"), event_date)
    tagged_df.hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(store, "append")
    return spark.read.schema(tagged_df.schema).parquet(store).drop(_DAY)


def create_profile_store(spark: SparkSession, log: str, store: str) -> None:
    """Create an updatable profile table from a raw event log if it does not already exist."""
    profile_table = _open_profile_table(spark, store)
    if profile_table.latest_version() < 0:
        profile_table.replace(user_profile(read_events(spark, log)))


def refresh_profiles(
    spark: SparkSession, log: str, delivery: str, store: str
) -> DataFrame:
    """Recompute and upsert the profiles of users with new events in a delivery.

    Returns the stored table with a `change` column giving each row's change type for this run. Accepted late events
    are also stored, so later refreshes include them. They are appended last to keep the job idempotent: a run that
    fails earlier can be retried, and rerunning a completed one finds no new events.
    """
    existing_events_df = read_events(spark, log).select(*EVENT_COLUMNS)
    profile_table = _open_profile_table(spark, store)
    late_events_path = f"{store}/late_events"
    if any(list_folder(spark, late_events_path)):
        existing_events_df = existing_events_df.unionByName(
            spark.read.parquet(late_events_path)
        )
    new_events_df = materialize(
        find_new_events(
            drop_incomplete_events(read_events(spark, delivery)), existing_events_df
        )
    )
    if new_events_df.isEmpty():
        return profile_table.read().withColumn("change", lit("unchanged"))

    affected_users = LookupTable(new_events_df.select(USER).distinct(), [USER])
    updated_users_df = affected_users.attach_to(
        profile_table.read().select(USER), "left_semi"
    ).withColumn("change", lit("updated"))
    change_lookup = LookupTable(
        affected_users.table.join(updated_users_df, USER, "left").fillna(
            {"change": "inserted"}
        ),
        [USER],
    )
    profile_table.upsert(
        user_profile(
            affected_users.attach_to(existing_events_df, "left_semi").unionByName(
                new_events_df
            )
        )
    )
    new_events_df.write.parquet(late_events_path, "append")
    return change_lookup.attach_to(profile_table.read()).fillna({"change": "unchanged"})


def _open_profile_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/profiles", (USER,))
