"""Checkpointing, caching and scratch storage for intermediate results, tolerant of executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aislewise.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COALESCE_CACHED_PLANS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured_dir or _create_temp_dir(context.master))
    return configured_dir or context.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="aislewise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint so that its rows and partitioning remain stable."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Cache DataFrames for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    for df in tables:
        with default_settings(df.sparkSession, _COALESCE_CACHED_PLANS):
            df.persist()
    try:
        yield
    finally:
        for df in tables:
            df.unpersist()
