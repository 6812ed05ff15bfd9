import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_tables
from tillgate.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session tuned for tiny inputs, where whole-stage codegen would take longer than execution.

    The time zone deliberately observes daylight saving time: no result may depend on it. Failed tasks are retried
    once, and implicit cross joins raise an error.
    """
    settings = {
        "spark.master": "local[6,2]",
        "spark.driver.memory": "3g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillgate tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
