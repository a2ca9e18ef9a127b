"""Shared Spark session, store and snapshot fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from logscope.session import build_session
from logscope.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import write_snapshot
from tests.compare import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def pytest_collection_finish(session):
    """Fail fast with a single error if the collected tests need sample data and TEST_DATA_DIR is unset."""
    needs_sample_data = any(
        {"sample", "snapshot"} & set(item.fixturenames) for item in session.items
    )
    if needs_sample_data and "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/"
        )


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large, fractional-hour UTC offset to check that results are timezone-independent."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def only_scalable_plans(monkeypatch):
    """Fail tests that collect or checkpoint a plan with a Cartesian product, nested loop join or row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = get_physical_plan(df)
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample snapshot, which models a realistic fleet of services."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small edge-case snapshot with many ties, nulls, hot keys and extreme values."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a snapshot in which every table is empty."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def snapshot(request):
    return request.getfixturevalue(request.param)
