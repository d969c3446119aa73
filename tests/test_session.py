"""The work folder comes from the session's checkpoint setting and is fresh per call."""

from rankmart.session import checkpoint_root, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
