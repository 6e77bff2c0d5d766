import os
from pathlib import Path

import pytest

from freshet.runtime.session import get_spark_session
from tests.awkward import edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone behind UTC to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    session = get_spark_session("freshet tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture
def data_with(spark, tmp_path_factory):
    """Return a factory that writes the edge-case tables to a data directory, with optional overrides."""

    def make_data_dir(**overrides: list[dict]) -> str:
        return write_tables(
            tmp_path_factory.mktemp("data"), **{**edge_case_tables(), **overrides}
        )

    return make_data_dir


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep all eight partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
