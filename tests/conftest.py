"""Shared fixtures.

Each test runs a series of tiny Spark jobs that leaves most cores idle, so tests that use only the
fixtures in ``THREAD_SAFE_FIXTURES`` run first, concurrently. All other tests, such as those that
change settings or patch code, run sequentially afterwards.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from caseload.session import build_local_session
from tests import awkward
from tests.support import patient, sample_folder, write_data_folder

# Tests run many tiny jobs, which finish too quickly to benefit from the JVM's optimising compiler.
SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.shuffle.partitions": 4,
    "spark.ui.retainedJobs": 20_000,
    "spark.ui.retainedStages": 40_000,
}
CORES = min(os.cpu_count(), 8)
THREAD_SAFE_FIXTURES = {
    "spark",
    "folders",
    "tmp_path",
    "tmp_path_factory",
    "request",
    "started_tests",
}


def parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def can_run_concurrently(test: pytest.Function) -> bool:
    return (
        {"spark", "started_tests"}
        <= set(test.fixturenames) - set(parameters(test))
        <= THREAD_SAFE_FIXTURES
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda test: not can_run_concurrently(test))


def pytest_pyfunc_call(pyfuncitem):
    if not can_run_concurrently(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def started_tests(request, tmp_path_factory):
    """Submit the selected thread-safe tests to a pool and yield their futures, keyed by test."""

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if name in parameters(test):
            return parameters(test)[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    def submit_test(test: pytest.Function):
        arg_names = inspect.signature(test.obj).parameters
        return pool.submit(
            test.obj, **{name: resolve_argument(test, name) for name in arg_names}
        )

    pool = ThreadPoolExecutor(CORES)
    yield {
        test: submit_test(test)
        for test in request.session.items
        if can_run_concurrently(test)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(CORES, SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the test data folders, keyed by scenario name."""
    tables = awkward.tables(seed=7)
    null_disease_tables = {
        **tables,
        "patients": tables["patients"][:60] + [patient(None)] * 61,
        "patient_updates": [
            {**row, "disease_name": None} if row["update_id"] % 4 else row
            for row in tables["patient_updates"]
        ],
    }
    return {
        "sample": sample_folder("sf0.001"),
        "larger": sample_folder("sf0.01"),
        "awkward": write_data_folder(tmp_path_factory.mktemp("awkward"), **tables),
        "null_leads": write_data_folder(
            tmp_path_factory.mktemp("null_leads"), **null_disease_tables
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }
