import os
from pathlib import Path

import pytest

from clipyard import session
from clipyard.sinks.output import Output
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_TABLE_PLANS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_session = (
        session.create_builder("clipyard-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Stop workers importing the package from the working directory; a cluster has no copy there.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        # Loopback TCP to the Python workers can stall under load on some kernels.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.unix.domain.socket.dir", "/tmp")
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output.at(spark, str(tmp_path / "out"))


@pytest.fixture
def large_table_plans(spark):
    with session_settings(spark, LARGE_TABLE_PLANS):
        yield
