"""Tests for temporary table storage and for restoring the Spark session config after a job."""

from types import SimpleNamespace

import pytest

from fleetlake.session import preferring
from fleetlake.sources import files
from fleetlake.sources.scratch import get_shared_root, temporary_tables


def make_fake_cluster_session(**settings: str) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_shared_root_uses_configured_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_root(session) == "hdfs:///scratch"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session())


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables() as stage:
        (path,) = stage(spark.range(1, numPartitions=1), "numbers").inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_preferred_settings_respect_session_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "UTC", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "Asia/Kathmandu",
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
