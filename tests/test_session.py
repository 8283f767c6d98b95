"""Session helpers: shared work folder and scale settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyworks.session import SCALE_SETTINGS, new_run_dir, shared_work_dir, with_scale_settings


def test_work_folder_is_the_checkpoint_folder(spark):
    work = shared_work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert work == configured.rstrip("/")
    assert new_run_dir(spark, "x").startswith(work + "/x-")
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_scale_settings_reach_the_builder():
    builder = with_scale_settings(SparkSession.builder)
    options = builder._options
    for key, value in SCALE_SETTINGS.items():
        assert options[key] == value
