"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.frames import huge_table_plans
from tests.odd_tables import write_edge_case_tables
from widelogit.session import build_session


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "widelogit tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # On tiny tables, codegen and checksum files dominate runtime, not row processing.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "4",
            # Use a time zone with both a fractional-hour UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["odd_dir", "data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    with huge_table_plans(spark):
        yield
