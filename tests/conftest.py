"""Shared fixtures for the Spark session, data directories and query results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stakemap.queries.catalog import catalog
from stakemap.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, collect_rows, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC time zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def folder(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


def _is_sql_comparison_test(item: pytest.Item) -> bool:
    return item.name.startswith("test_query_matches_its_sql[")


def pytest_collection_modifyitems(items):
    """Run SQL comparison tests last so that their background queries have time to finish."""
    items.sort(key=_is_sql_comparison_test)


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Yield result futures for the SQL comparison tests, keyed by query name and data fixture.

    Small queries spend most of their time waiting, so they run concurrently, in separate sessions
    that are isolated from config changes made by tests.
    """
    sessions = {"sample_dir": spark.newSession(), "awkward_dir": spark.newSession()}
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        sessions["awkward_dir"].conf.set(key, value)

    def run_query(name: str, data_fixture: str, data_dir: str) -> list[dict]:
        return collect_rows(catalog()[name].run(sessions[data_fixture], data_dir))

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in filter(_is_sql_comparison_test, request.session.items):
        name, data_fixture = item.callspec.params["name"], item.callspec.params["data"]
        futures[name, data_fixture] = pool.submit(
            run_query, name, data_fixture, request.getfixturevalue(data_fixture)
        )
    yield futures
    pool.shutdown(cancel_futures=True)
