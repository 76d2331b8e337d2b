import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealtally.runtime import session_settings
from dealtally.sources.sales_folder import SalesDataset
from tests.awkward_tables import generate_edge_case_tables
from tests.support import ALL_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root):
    return SalesDataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark, data_root):
    return SalesDataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return SalesDataset(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(7)),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    tables = {layout: [] for layout in ALL_TABLES}
    return SalesDataset(spark, write_tables(tmp_path_factory.mktemp("empty"), tables))


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate joining two large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
