"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from fanpulse.session import checkpoint_root, use_utc, work_dir


def test_work_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/fanpulse/job-") and b.startswith(f"{root}/fanpulse/job-")


def test_jobs_compute_in_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
