import os
from pathlib import Path

import pytest
from starloom.session import build_session
from starloom.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset, write_sources


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample(spark):
    """Realistic source tables."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Source tables with nulls, duplicates, orphaned keys, extreme amounts and malformed files."""
    return Dataset(
        write_sources(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Empty source tables."""
    return Dataset(write_sources(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)
