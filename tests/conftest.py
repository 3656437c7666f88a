"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logpulse.workspace import SHARED_FOLDER_SETTING
from tests.samples import edge_case_datasets, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone far from both UTC and the service's to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Create a data directory of synthetic edge-case rows."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), **edge_case_datasets())


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run the Spark jobs of a parametrized test's selected cases concurrently, since small jobs leave most cores idle.

    `side_by_side(node, func)` returns `func(**params)` for the test case `node`.
    """
    futures = {}
    pool = ThreadPoolExecutor(4)

    def get_result(node, func):
        for case in request.session.items:
            if case.function is node.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(func, **case.callspec.params)
        return futures[node.nodeid].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
