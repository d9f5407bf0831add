"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tests.building import write_input_tables
from tests.messy_data import generate_messy_dataset
from tests.small_data import SMALL_DATASET
from tillhouse.analytics.marts import publish_marts
from tillhouse.operators import ranges, skew
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import OPERATIONAL_TABLES, SALES_FACT
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small datasets use all shuffle partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def split_joins(settings, monkeypatch):
    """Disable auto-broadcast and lower the hot-key threshold to trigger skew join splitting."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 3)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task sort limit to 1,000 rows and return that limit."""
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 1000)
    return ranges.ROWS_PER_TASK


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_dataset(seed=1)


@pytest.fixture(scope="session")
def messy_folder(spark, tmp_path_factory, messy_rows):
    return write_input_tables(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def small_folder(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("small"), SMALL_DATASET)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def small_warehouse(spark, small_folder):
    """Load the small restaurant's operational tables, sales fact and marts into a warehouse."""
    loaded_warehouse = Inputs(spark, small_folder).stock(
        None, *OPERATIONAL_TABLES, SALES_FACT
    )
    publish_marts(loaded_warehouse)
    return loaded_warehouse
