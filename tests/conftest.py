from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.runtime import BROADCAST_THRESHOLD_KEY, session_settings
from tallyhouse.session import build_session
from tallyhouse.sources.records import LARGE_FILE_BYTES_KEY
from tests.hostile import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_sets() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_sets: Path) -> str:
    return str(data_sets / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_sets: Path) -> str:
    return str(data_sets / "sf0.01")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and lower the large-file threshold to exercise the large-data code paths."""
    settings = {BROADCAST_THRESHOLD_KEY: "-1", LARGE_FILE_BYTES_KEY: "40"}
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def hostile(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(params=["ordinary", "hostile", "hostile at scale"])
def source(request: pytest.FixtureRequest) -> str:
    """Return a directory of source tables. The "hostile at scale" case also forces the large-data code paths."""
    if request.param == "hostile at scale":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(
        "medium" if request.param == "ordinary" else "hostile"
    )
