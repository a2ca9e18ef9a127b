"""Fixtures for the corpus operators."""

import pytest

from logscope.llm import frames
from logscope.session import session_setting
from tests.builders import read_table


@pytest.fixture(scope="session")
def sample_documents(sample):
    return read_table(sample, "documents")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: once with broadcast joins enabled and once with shuffle joins forced."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
