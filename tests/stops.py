"""Fault injection that fails a job immediately before and after it commits to each table."""

from collections import Counter
from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException

from logscope.sources import files

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry ``job`` until it succeeds and return the number of injected failures.

    The first commit to each table fails after its data is written, and the second right after it has succeeded.
    """
    original_commit = files.create_text_file
    attempts = Counter()

    def flaky_commit(spark, path, text=""):
        table = path.rpartition("/")[0]
        attempts[table] += 1
        if attempts[table] > 1:
            original_commit(spark, path, text)
        if attempts[table] <= 2:
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    failure_count = 0
    with mock.patch.object(files, "create_text_file", flaky_commit):
        while True:
            try:
                job()
                return failure_count
            except (InterruptedError, StreamingQueryException) as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
                failure_count += 1
