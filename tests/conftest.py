"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from heatline.operators.blocks import HOT_KEY_ROWS_CONF
from heatline.session import build_session
from tests import odd_feeds

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "heatline tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Short jobs on small tables run faster without the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Use a half-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    originals = {}

    def override_settings(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, original in originals.items():
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


@pytest.fixture
def all_keys_hot(settings):
    """Treat every key as a hot key, so that even tiny inputs cross many block boundaries."""
    settings({HOT_KEY_ROWS_CONF: 1})


@pytest.fixture(params=["heap", "disk"])
def any_state_store(request, settings):
    """Parametrize over the on-heap state store (a session override) and the RocksDB default."""
    if request.param == "heap":
        provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        settings({"spark.sql.streaming.stateStore.providerClass": provider})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample data at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables; see `tests.odd_feeds`."""
    data_dir = tmp_path_factory.mktemp("odd feeds")
    odd_feeds.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty feeds")
    odd_feeds.write_all_tables(data_dir, keep_rows=False)
    return str(data_dir)


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir", "sample_dir"])
def any_dir(request) -> str:
    """Parametrize over the edge-case, empty and sample data directories."""
    return request.getfixturevalue(request.param)
