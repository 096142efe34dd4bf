from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import deliveries
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            # Use a time zone with DST to expose unintended session time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def new_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with no temp views, whose config a test can safely change."""
    return spark.newSession()


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(deliveries.sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return deliveries.write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return deliveries.write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path: Path) -> deliveries.LandingZone:
    return deliveries.LandingZone(tmp_path / "landing")


@pytest.fixture
def location(tmp_path: Path) -> str:
    return str(tmp_path / "store")
