"""Where jobs write: under the session's checkpoint folder, a new folder per run."""

import pytest

from snapmart.session import DEFAULT_CONF, checkpoint_root, new_work_folder


def test_work_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_folder(spark, "x"), new_work_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_default_settings_keep_the_ui_off_and_adaptive_execution_on():
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"


def test_a_cluster_session_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
