from pathlib import Path
from unittest.mock import Mock

import pytest

from aislewise.operators.ordering import with_row_number
from aislewise.workspace import (
    cached,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.support import rows


def session_stub(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_scratch_paths_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(5))
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert materialized_df.count() == 5
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path.startswith(f"{checkpoint_dir}/job-") and first_path != second_path


def test_cluster_uses_configured_checkpoint_dir():
    session = session_stub("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub("yarn", None))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = session_stub("local[2]", None)
    get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7, 11)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_row_numbers_are_stable_after_shuffle_and_cache_loss(large):
    numbered_df = with_row_number(
        large.range(5000).selectExpr("uuid() AS token"), ["token"], "place"
    )
    expected = rows(numbered_df)
    spark_env = large._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for persisted_rdd in large._jsc.getPersistentRDDs().values():
        persisted_rdd.unpersist(True)
    assert rows(numbered_df) == expected
