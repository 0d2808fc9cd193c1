import os
from pathlib import Path

import pytest

from aforo.session import open_session
from aforo.sources.store import Store
from tests import awkward_city
from tests.support import LOW_THRESHOLD_CONF, write_data_dir, settings


@pytest.fixture(scope="session")
def spark():
    return open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Mexico_City",
        }
    )


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["roomy", "cramped"])
def either_route(request, spark):
    """Run a test twice: with defaults, and with low thresholds that force large-input code paths."""
    with settings(spark, LOW_THRESHOLD_CONF if request.param == "cramped" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward_city.generate_tables()
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
