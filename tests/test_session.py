"""The shared work folder: taken from the session, one fresh folder per run."""

from reachkit.session import new_run_dir, work_root


def test_work_root_follows_the_session(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        # Without the setting, the folder is the parent of the context's checkpoint folder.
        assert root in spark.sparkContext.getCheckpointDir()


def test_runs_get_separate_folders(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark)) and "/job/" in a
