"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from aerolake.operators.joins import BROADCAST_LIMIT_SETTING
from aerolake.session import build_session
from aerolake.sources.warehouse import Warehouse
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to verify that results don't depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks once, to mimic a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with a year of realistic sample data, about 24,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables with nulls, duplicates, ties, malformed strings and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Factory that writes input tables (empty unless given) and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checkpointed(spark, monkeypatch) -> set[str]:
    """Record the names of all columns checkpointed during the test."""
    df_class, columns = type(spark.range(0)), set()
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df, *args):
        columns.update(df.columns)
        return original_checkpoint(df, *args)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return columns


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths by disabling broadcast joins and partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
