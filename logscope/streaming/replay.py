"""Replay stored logs through a streaming job in ingestion order, to backfill results or backtest a rule."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.times import Period
from logscope.session import new_work_folder
from logscope.sources.inputs import stream_input
from logscope.streaming.runner import Progress


def replay_arrivals(
    logs: DataFrame,
    start_job: Callable[[DataFrame, Progress], StreamingQuery],
    restart_times: Sequence[datetime] = (),
) -> None:
    """Run an unmodified streaming job over ``logs``, restarting it at each ingestion time in ``restart_times``.

    A table's files are unordered, so the rows between two restarts are copied to a staging directory and processed
    as one micro-batch before the next rows are staged.
    """
    work_dir = new_work_folder(logs.sparkSession)
    staging_dir = f"{work_dir}/inbox"
    for start, end in pairwise([None, *sorted(restart_times), None]):
        logs.filter(Period(start, end).contains(col("ingested_at"))).write.mode(
            "append"
        ).parquet(staging_dir)
        start_job(
            stream_input(logs.sparkSession, staging_dir, logs.schema),
            Progress(work_dir),
        ).awaitTermination()
