from __future__ import annotations

import os
from pathlib import Path

import pytest

from funnelhouse import build_session
from funnelhouse.operators import skew
from funnelhouse.sources.store import Store
from tests.support.landing import LandingBuilder
from tests.support.messy import build_messy_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from both UTC and the business time zone, to expose session time zone bugs.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small feeds with many nulls, ties, duplicates and boundary dates."""
    return build_messy_landing(spark, tmp_path_factory.mktemp("messy"), seed=1).write()


@pytest.fixture
def landing(spark, tmp_path) -> LandingBuilder:
    """Return a builder with a small catalog and empty feeds for the test to populate."""
    return LandingBuilder(spark, tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def eager_salting(monkeypatch):
    """Treat keys with three or more rows as hot, so small datasets exercise the salting logic."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
