import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from offerlake.session import ship_package


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="offerlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("offerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")  # plans show whole paths
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def pytest_runtest_setup(item):
    """Cases on the odd-rows tables need that folder beside the scale folders."""
    uses_odd = getattr(item, "callspec", None) is not None and item.callspec.params.get("scale") == "odd"
    uses_odd = uses_odd or "odd" in item.name
    if uses_odd and not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        pytest.skip("the odd-rows tables are not in TEST_DATA_DIR")
