"""Tests for the shared checkpoint directory and Spark session configuration."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from remitlake import clock, session
from remitlake.jobs import JOBS


def test_staging_and_checkpointing_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in session.stage_as_parquet(spark.range(3)).inputFiles()
    )
    checkpointed_df = session.checkpoint(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def unconfigured(monkeypatch):
    monkeypatch.setattr(session, "_assumed", {})
    return SimpleNamespace(conf={})


def test_warns_when_falling_back_to_demo_salt(unconfigured):
    assert session.resolve_token_salt(unconfigured, "given") == "given"
    with pytest.warns(UserWarning, match="demo salt"):
        assert session.resolve_token_salt(unconfigured) == session.DEMO_SALT


@pytest.mark.parametrize("name", ["kyc_ingest_stream", "kyc_dead_letters"])
def test_persistent_table_requires_explicit_salt(unconfigured, source, target, name):
    with pytest.raises(ValueError, match="Pass a salt"):
        JOBS[name](unconfigured, source, target)


def test_row_level_view_requires_viewer(unconfigured, source):
    with pytest.raises(ValueError, match="Name a viewer"):
        JOBS["row_level_view"](unconfigured, source)


def test_clock_uses_system_time_unless_overridden(unconfigured):
    assert datetime.now(UTC) <= clock.now(unconfigured) <= datetime.now(UTC)
    session.set_fallback_settings({clock.NOW_SETTING: "2020-01-01T00:30+01:00"})
    assert clock.today(unconfigured) == date(2019, 12, 31)
    unconfigured.conf[clock.NOW_SETTING] = "2021-01-01T00:30"
    assert clock.today(unconfigured) == date(2021, 1, 1)
