"""Where jobs checkpoint and write their intermediate tables."""

from __future__ import annotations

from marketgraph.session import checkpoint_dir, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    # Spark keeps each application's checkpoints in its own subfolder of the configured folder.
    assert configured and configured.rstrip("/") in checkpoint_dir(spark)
