"""Shared fixtures for the Spark session and test data folders."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tallyhouse.storage.files import Location
from tallyhouse.storage.warehouse import Warehouse
from tests.awkward_data import make_edge_case_tables
from tests.support import sample_folder, write_folder

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a DST time zone, to catch results that depend on the zone."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the paths of the sample, edge-case and empty data folders, keyed by name."""
    return {
        "sample": sample_folder("sf0.01"),
        "awkward": write_folder(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def place(spark: SparkSession, tmp_path: Path) -> Location:
    """Return the location of an empty temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(place: Location) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(place / "warehouse")
