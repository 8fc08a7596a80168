from pathlib import Path
from types import SimpleNamespace

import pytest

from airstrata.session import (
    materialize,
    get_shared_dir,
    run_concurrently,
    temporary_copy,
)
from airstrata.sources.folders import Folder


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub with `spark.checkpoint.dir` unset."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: context.folder, folder=checkpoint_dir
    )
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn"))
    assert (
        get_shared_dir(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


def test_local_mode_reuses_one_temp_dir():
    local_session = make_stub_session("local[2]")
    assert Path(get_shared_dir(local_session)).is_dir() and get_shared_dir(
        local_session
    ) == get_shared_dir(local_session)


def test_temporary_copy_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with temporary_copy(materialized_df) as copy_df:
        assert copy_df.count() == 3
    assert (
        set(Path(get_shared_dir(spark)).iterdir()) == paths_before
        and materialized_df.count() == 3
    )


def test_discard_rejects_preexisting_folder(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").is_dir()


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
