"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from spendscope.session import RECOMMENDED_CONF, fresh_dir, local_path, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_fresh_dirs_are_new_and_below_the_work_dir(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/x-")


def test_local_path_strips_the_scheme():
    assert local_path("file:/tmp/a/b") == "/tmp/a/b"
    assert local_path("file:///tmp/a") == "/tmp/a"


def test_recommended_settings_enable_adaptive_execution(spark):
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
