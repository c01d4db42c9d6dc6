"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.shops import write_shop_tables
from tillbook.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "4m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that plans small data as if it were large, in a time zone far from UTC.

    Automatic broadcast joins and AQE partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes the given tables to a plain directory.

    Any table that is not given is written empty.
    """
    return lambda **tables: write_shop_tables(tmp_path / "shop", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    """Return an unused path for a store or other output."""
    return str(tmp_path / "target")
