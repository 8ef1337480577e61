import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a session with Spark's default planner settings, which library users may be running with."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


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
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Write multi-file copies of the small tables with many more missing values, duplicates and edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that small tables exercise batch merging."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 37)
    yield
    spark.conf.unset(config_key)
