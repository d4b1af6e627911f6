"""Tests for the Spark session's shared folder and caching helpers."""

from types import SimpleNamespace

import pytest

from riskloom.runtime import (
    LOCAL_FOLDER_VARIABLE,
    cached,
    run_concurrently,
    resolve_output_folder,
    get_shared_folder,
)


def test_default_output_is_unique_subfolder_of_shared_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def stub_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": "file:/w"}
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master, monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/on/one/machine")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session_without_checkpoint_dir(master)[0])


def test_local_session_uses_env_var_or_falls_back_to_warehouse_dir(monkeypatch):
    session, checkpoint_dirs = stub_session_without_checkpoint_dir("local[2]")
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/mine")
    assert get_shared_folder(session) == "/mine"
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE)
    assert get_shared_folder(session) == "file:/w/riskloom"
    assert checkpoint_dirs == ["/mine", "file:/w/riskloom"]


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(17)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [9, 1, 5]
    ) == [9, 1, 5]
