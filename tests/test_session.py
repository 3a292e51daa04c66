"""Tests for the shared directory, bounded collection and temporary session settings."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortwise.session import (
    TooManyRowsError,
    collect_bounded,
    materialize,
    session_settings,
    get_shared_dir,
    new_work_dir,
)


def test_work_dirs_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1
    assert new_work_dir(spark, "job").startswith(checkpoint_dir)
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with session_settings(spark, {"spark.cohortwise.limit.courses": "3"}):
        assert len(collect_bounded(spark.range(3), "courses")) == 3
        with pytest.raises(
            TooManyRowsError, match="at most 3 courses.*spark.cohortwise.limit.courses"
        ):
            collect_bounded(spark.range(4), "courses")
    assert len(collect_bounded(spark.range(4), "courses")) == 4


def test_settings_are_restored_after_failure(spark):
    with pytest.raises(InterruptedError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "77"}
    ):
        raise InterruptedError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
