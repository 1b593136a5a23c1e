"""Tests for the checkpoint and scratch directories that hold intermediate results."""

from pathlib import Path

import pytest

from casetally import workspace
from casetally.sources import filesystem


class StubSession:
    """Minimal SparkSession stub for resolving the checkpoint directory, which starts unset."""

    def __init__(self, master, **settings):
        self.master, self.conf, self.sparkContext, self.folder = (
            master,
            settings,
            self,
            None,
        )

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    folder = workspace.get_shared_folder(spark)
    entries_before = {entry.name for entry in filesystem.list_folder(spark, folder)}
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert {
        entry.name for entry in filesystem.list_folder(spark, folder)
    } - entries_before
    assert checkpointed_df.count() == 3
    assert workspace.new_scratch_path(spark, "report").startswith(folder)


def test_discard_only_deletes_folders_from_current_run(spark, tmp_path):
    scratch_path = workspace.new_scratch_path(spark, "scratch")
    filesystem.create_marker(spark, f"{scratch_path}/part")
    workspace.discard(spark, scratch_path)
    assert not filesystem.exists(spark, scratch_path)
    with pytest.raises(ValueError, match="not made by this run"):
        workspace.discard(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_uses_configured_checkpoint_folder():
    cluster_session = StubSession(
        "yarn", **{workspace.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_only_local_session_falls_back_to_local_folder():
    assert Path(workspace.get_shared_folder(StubSession("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(StubSession("yarn"))
