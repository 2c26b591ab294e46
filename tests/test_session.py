"""Test that intermediate results are written to the cluster's configured checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from varve.session import materialize, get_shared_folder, temporary_tables


def make_fake_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_folder(make_fake_session("local[2]"))).is_dir()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_tables_removes_only_its_own_files_on_failure(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    retained_files = get_input_paths(materialize(spark.range(3), "numbers"))
    with pytest.raises(OSError, match="made-up"), temporary_tables(spark):
        temp_files = get_input_paths(materialize(spark.range(3), "numbers"))
        assert temp_files and all(file.exists() for file in temp_files)
        raise OSError("made-up failure")
    retained_files += get_input_paths(materialize(spark.range(3), "numbers"))
    assert all(file.exists() for file in retained_files) and not any(
        file.exists() for file in temp_files
    )
