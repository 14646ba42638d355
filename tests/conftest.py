import os
import uuid
from pathlib import Path

import pytest

from forgepulse.session import build_session
from forgepulse.sources.warehouse import Warehouse
from tests.building import write_snapshot
from tests.messy_snapshot import write_messy_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_snapshot(tmp_path_factory):
    return write_messy_snapshot(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sf0.01", "messy"])
def snapshot(request):
    """Parametrize a test over a realistic snapshot and one with many edge cases."""
    if request.param == "messy":
        return request.getfixturevalue("messy_snapshot")
    return str(request.getfixturevalue("snapshots") / request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))
