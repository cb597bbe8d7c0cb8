"""Shared Spark session and data lake fixtures."""

import os
from pathlib import Path

import pytest

from remitlake.clock import NOW_SETTING
from remitlake.operators.ordered import MIN_HOT_ROWS_SETTING
from remitlake.plans.privacy.access import VIEWER_SETTING
from remitlake.session import DEMO_SALT, SALT_SETTING, build_session, overriding
from tests import hostile
from tests.rows import NOW


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must be in UTC. An unusual offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            SALT_SETTING: DEMO_SALT,
            NOW_SETTING: NOW.isoformat(),
            VIEWER_SETTING: "viewer_01",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_lake() -> str:
    """Return the path to a lake with 10,000 realistic transfers and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    return hostile.write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold so that keys with a few hundred rows are split as skewed keys."""
    with overriding(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        yield


@pytest.fixture
def hostile_lake(hostile_folder, small_hot_keys) -> str:
    """Return the path to a small lake with many ties, nulls, boundary values and hot keys."""
    return hostile_folder


@pytest.fixture(params=["sample_lake", "hostile_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path) -> str:
    """Return a temporary path for the test to write its own source lake to."""
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
