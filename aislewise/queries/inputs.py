"""Helpers for loading the two user tables that many queries take as input."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.tables import load, table_path

USER_TABLES = ("profile_archive", "behavior_archive")


def user_table_paths(data_dir: str) -> list[str]:
    """Return the paths of the profile and behavior tables."""
    return [table_path(data_dir, name) for name in USER_TABLES]


def load_user_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the profile and behavior tables."""
    return [load(spark, data_dir, name) for name in USER_TABLES]
