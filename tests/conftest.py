import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

from amberline.functions import times
from amberline.queries.defaults import RUN_DATE
from amberline.session import build_session
from tests.support.duck import Duck
from tests.support.messy import write_empty_tables, write_messy_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    # Many tests run SQL that is expected to fail, and each failure would produce verbose logs.
    session.sparkContext.setLogLevel("OFF")
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def todays_date(monkeypatch: pytest.MonkeyPatch) -> None:
    """Freeze the current date at the last day of the sample data."""
    monkeypatch.setattr(times, "utc_today", lambda: RUN_DATE)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a directory lookup for datasets: "messy", "empty", or any under TEST_DATA_DIR."""
    writers = {
        "messy": lambda path: write_messy_tables(path, seed=1),
        "empty": write_empty_tables,
    }

    @cache
    def get_dataset_dir(name: str) -> str:
        if name not in writers:
            if "TEST_DATA_DIR" not in os.environ:
                pytest.exit(
                    "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
                )
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        path = tmp_path_factory.mktemp(name)
        writers[name](path)
        return str(path)

    return get_dataset_dir


@pytest.fixture(scope="session", params=["messy", "empty", "sf0.01"])
def data_dir(request: pytest.FixtureRequest, folder_of: Callable[[str], str]) -> str:
    """Parametrize a test over the messy, empty and realistic datasets."""
    return folder_of(request.param)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Duck:
    return Duck(data_dir)
