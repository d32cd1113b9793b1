import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmart.sources.lake import FolderLake
from feedmart.sources.warehouse import Warehouse
from tests.odd_rows import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark():
    """Create a session far from UTC, with a half-hour offset and DST, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(data_root, tmp_path_factory) -> str:
    """Write a snapshot of the smallest test dataset, with handwritten edge-case rows added to each table."""
    return write_edge_case_snapshot(
        data_root / "sf0.001", tmp_path_factory.mktemp("snapshot")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def lake(spark, tmp_path) -> FolderLake:
    folder_lake = FolderLake(spark, str(tmp_path / "the lake é"))
    folder_lake.create()
    return folder_lake


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session options until the end of the test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)
