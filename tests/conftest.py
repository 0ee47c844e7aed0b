import os
from contextlib import contextmanager

import pytest

from pixelmill.session import build_session
from tests import awkward
from tests.support import run_side_by_side


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # For many short queries, compilation and call-site tracking cost more than processing rows.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data root, which has one directory of tables per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original.items():
                spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def without_broadcasts(with_settings):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write_tables(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return awkward.write_tables(spark, tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sf0.001", "awkward", "empty"])
def tables(request, data_dir):
    """Provide each dataset directory small enough for the brute-force implementations."""
    if request.param.startswith("sf"):
        return f"{data_dir}/{request.param}"
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def result_of(request, spark, tables):
    """Return a function that gets the result rows of a named query over ``tables``.

    Small queries are latency-bound, so requesting one runs all the module's ``QUERIES`` concurrently.
    """

    def get_query_rows(name):
        return (
            run_side_by_side(spark, tables, request.module.QUERIES)[name]
            .result()
            .to_pylist()
        )

    return get_query_rows
