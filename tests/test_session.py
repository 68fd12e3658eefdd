"""Where jobs write: the session's shared checkpoint folder."""

from __future__ import annotations

from trackwise.session import ensure_checkpoint_dir, new_run_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_dir(spark):
    current = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert current == (configured or spark.sparkContext.getCheckpointDir())
    # An existing setting is never replaced.
    assert ensure_checkpoint_dir(spark, "/elsewhere/not/used") == current


def test_each_run_gets_a_fresh_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
