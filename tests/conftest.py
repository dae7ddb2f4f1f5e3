import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A plain session in a time zone far from UTC, since the library must not rely on custom settings or on UTC."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def any_data_dir(request, data_dir, tmp_path_factory):
    """A data directory parametrized over sample, edge-case (nulls, ties, duplicates) and empty tables."""
    from tests.awkward_tables import write_awkward_tables, write_empty_tables

    if request.param == "sample":
        return data_dir
    folder = tmp_path_factory.mktemp(request.param)
    {"awkward": write_awkward_tables, "empty": write_empty_tables}[request.param](
        data_dir, folder
    )
    return str(folder)
