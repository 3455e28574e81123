"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from subledger.operators.skew import BROADCAST_LIMIT_KEY
from subledger.session import build_session
from tests.odd_rows import EdgeCaseGenerator
from tests.tables import write_tables

# Disable broadcast joins and partition coalescing so small inputs get the same plan as large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
    }
    return build_session("local[4]", settings)


@pytest.fixture
def as_if_large(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


def sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample("sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample("sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Generate random edge-case rows for each table. Set ODD_ROWS_SEED to vary the data."""
    return EdgeCaseGenerator(int(os.environ.get("ODD_ROWS_SEED", "0"))).tables()


@pytest.fixture(scope="session")
def odd_tables(odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
