import os
from types import SimpleNamespace

import pytest

from reelsift import session


def mock_session_without_checkpoint_dir(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn", []))


def test_local_session_defaults_to_temp_checkpoint_dir():
    checkpoint_dirs = []
    temp_dir = session.get_checkpoint_dir(
        mock_session_without_checkpoint_dir("local[2]", checkpoint_dirs)
    )
    assert checkpoint_dirs == [temp_dir] and os.path.isdir(temp_dir)


def test_scratch_path_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    cluster_session = mock_session_without_checkpoint_dir("yarn", checkpoint_dirs)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert session.new_scratch_path(cluster_session).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_tune_preserves_user_config(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    session.tune(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_sql_preserves_braces_and_keeps_inputs_cached(spark):
    numbers_df = spark.range(3).cache()
    result = session.sql(
        "SELECT '{a}' AS text, count(*) FROM $numbers", numbers=numbers_df
    ).collect()
    still_cached = numbers_df.storageLevel.useMemory
    numbers_df.unpersist()
    assert result == [("{a}", 3)] and still_cached
