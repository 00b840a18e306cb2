from __future__ import annotations

import os
from pathlib import Path

import pytest

from lastro.runtime.session import build_session, settings
from lastro.sources.warehouse import Warehouse
from tests import feeds
from tests.support import LOW_HOT_KEY_THRESHOLD_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lastro-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Disable the optimizing JIT compiler, whose overhead isn't worth it on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case feeds with many ties, duplicates, nulls and hot keys."""
    return feeds.write_tables(
        tmp_path_factory.mktemp("awkward"), feeds.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return feeds.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hot_keys(spark):
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONFIG):
        yield
