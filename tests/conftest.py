"""Shared fixtures: a local Spark session, the sample data directory and console capture."""

import os
from pathlib import Path

import pytest

from tallyweir.session import build_session
from tallyweir.streaming.console import CONSOLE


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        CONSOLE: os.devnull,
    }
    session = build_session("tallyweir-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def console(spark, tmp_path_factory):
    """Yield a function that returns what Spark tasks have printed since it was last called."""
    output_path = tmp_path_factory.mktemp("console") / "screen"
    output_path.touch()
    spark.conf.set(CONSOLE, str(output_path))
    with output_path.open(encoding="utf-8", newline="") as output_file:
        yield output_file.read
    spark.conf.set(CONSOLE, os.devnull)
