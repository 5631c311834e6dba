"""Shared fixtures: a local Spark session for all tests, and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelcast.session import build_session
from tests.messy_tables import write_messy_tables
from tests.support import SMALL_SLICE_SETTINGS, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Hundreds of short jobs do not benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a large UTC offset to verify that results are independent of the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repository so that Python workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(small_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture
def short_slices(spark: SparkSession) -> Iterator[None]:
    with spark_settings(spark, SMALL_SLICE_SETTINGS):
        yield


@pytest.fixture(params=["usual", "messy"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the standard test tables and a messy copy whose hot keys are split into slices."""
    if request.param == "usual":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("short_slices")
    return request.getfixturevalue("messy_dir")
