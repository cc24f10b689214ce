"""Shared-folder helpers respect the session's checkpoint folder and create nothing themselves."""

from __future__ import annotations

import os

from reelstat import session


def test_checkpoint_root_uses_the_session_setting(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert session.checkpoint_root(spark) == configured


def test_fresh_folders_are_new_and_not_created(spark):
    a = session.fresh_folder(spark, "job")
    b = session.fresh_folder(spark, "job")
    assert a != b
    assert not session.path_exists(spark, a)
    assert a.startswith(session.checkpoint_root(spark))


def test_list_subfolders_of_missing_path_is_empty(spark, tmp_path):
    assert session.list_subfolders(spark, str(tmp_path / "absent")) == []
    (tmp_path / "present" / "x=1").mkdir(parents=True)
    assert session.list_subfolders(spark, str(tmp_path / "present")) == ["x=1"]
    assert os.path.isdir(tmp_path / "present")
