"""Shared result format for audits: one `(check, subject, value, status)` row per finding."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from aislewise.operators.small_tables import create_small_table

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
INFO = "INFO"


class Finding(NamedTuple):
    """The result of one audit check: its name, subject, observed value and status."""

    check: str
    subject: str
    value: object
    status: str = INFO


def check_status(condition: bool, failure_status: str = WARN) -> str:
    """Return `PASS` if the condition is true, otherwise `failure_status`."""
    return PASS if condition else failure_status


def check_status_column(condition: Column, failure_status: str = WARN) -> Column:
    """Return a column that is `PASS` where the condition is true, otherwise `failure_status`."""
    return when(condition, PASS).otherwise(failure_status)


def findings_to_df(spark: SparkSession, findings: Iterable[Finding]) -> DataFrame:
    """Convert findings to a DataFrame, storing their values as strings."""
    rows = [
        finding._replace(value=None if finding.value is None else str(finding.value))
        for finding in findings
    ]
    return create_small_table(
        spark, rows, "check string, subject string, value string, status string"
    )
