import os

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from caremill.session import build_session
from tests import odd_tables
from tests.support import physical_plan, shuffled_columns


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        os.environ.get("TEST_SPARK_MASTER", "local[*]"),
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and skewed keys."""
    tmp_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes."""
    plans, original_write = [], DataFrame.write.fget

    def recording_writer(df: DataFrame):
        plans.append(physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(recording_writer))
    return plans


@pytest.fixture
def written_shuffles(monkeypatch) -> list[set[str]]:
    """Capture the columns of each shuffle in the plans of the DataFrames that the test writes."""
    shuffles = []
    original_write = DataFrame.write.fget

    def recording_writer(df: DataFrame):
        shuffles.extend(shuffled_columns(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(recording_writer))
    return shuffles
