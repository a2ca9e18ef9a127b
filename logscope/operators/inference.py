"""Batch inference over prompts.

An *analyzer* takes rows with ``id``, ``prompt`` and the supporting evidence, and adds ``answer`` and ``call_error``.
A null answer indicates a failed call. :func:`make_model_analyzer` wraps any text model; the other analyzers do not
require a model.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    max_by,
    pandas_udf,
    struct,
    to_json,
    when,
)

from logscope.session import register_pickle_by_value

Analyzer = Callable[[DataFrame], DataFrame]


class TextModel(Protocol):
    """A callable that generates text from a prompt. It runs on executors and must be picklable and thread-safe."""

    def __call__(
        self, prompt: str, *, temperature: float, top_p: float, max_output_tokens: int
    ) -> str | None: ...


@dataclass(frozen=True)
class SamplingConfig:
    """Model sampling parameters. The defaults favour conservative, repeatable output of bounded length."""

    temperature: float = 0.2
    top_p: float = 0.8
    max_output_tokens: int = 2048


def run_model(
    prompts: DataFrame,
    model: TextModel,
    sampling: SamplingConfig = SamplingConfig(),
    *,
    tasks: int | None = None,
    calls_per_task: int = 8,
) -> DataFrame:
    """Call the model on each ``prompt`` and add its ``answer``, or a ``call_error`` if the call raises.

    An empty or None response becomes an empty answer and is not a failure. Calls are I/O-bound, so each task runs
    ``calls_per_task`` concurrently. Prompts are repartitioned evenly into ``tasks`` partitions, by default one per
    cluster core. Total concurrency is the product of the two, so size them to fit any rate limit.
    """
    register_pickle_by_value()
    sampling_kwargs = asdict(sampling)

    def call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            return _sanitize_utf8(model(prompt, **sampling_kwargs) or ""), None
        except Exception as error:
            return None, _sanitize_utf8(f"{type(error).__name__}: {error}")

    @pandas_udf("answer string, call_error string")
    def generate_responses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    list(pool.map(call_model, batch)), columns=["answer", "call_error"]
                )

    repartitioned = prompts.repartition(
        tasks or prompts.sparkSession.sparkContext.defaultParallelism
    )
    # Mark the UDF as non-deterministic so the optimizer does not duplicate model calls.
    responses = repartitioned.withColumn(
        "_reply", generate_responses.asNondeterministic()("prompt")
    )
    return responses.select(*prompts.columns, "_reply.answer", "_reply.call_error")


def make_model_analyzer(
    model: TextModel, sampling: SamplingConfig = SamplingConfig(), **limits: int | None
) -> Analyzer:
    """Create an analyzer that calls a text model. Concurrency ``limits`` are forwarded to :func:`run_model`."""
    return lambda prompts: run_model(prompts, model, sampling, **limits)


def make_replay_analyzer(responses: DataFrame) -> Analyzer:
    """Create an analyzer that replays each incident's latest recorded response, or reports a failed call if none."""
    latest = responses.groupBy(col("incident_id").alias("id")).agg(
        max_by(
            struct("answer", "call_error"), struct("responded_at", "response_id")
        ).alias("_reply")
    )
    error = when(
        isnull("_reply.answer"),
        coalesce("_reply.call_error", lit("No answer was recorded")),
    )

    def replay(prompts: DataFrame) -> DataFrame:
        return prompts.join(latest, "id", "left").select(
            *prompts.columns, "_reply.answer", error.alias("call_error")
        )

    return replay


def quoting_analyst(prompts: DataFrame) -> DataFrame:
    """Use the most frequent error message as the summary, for deployments without a model.

    The answer is empty if there are no errors.
    """
    message = get("top_errors", 0)["message"]
    answer = when(
        message.isNotNull(), to_json(struct(message.alias("summary")))
    ).otherwise("")
    return prompts.withColumns(
        {"answer": answer, "call_error": lit(None).cast("string")}
    )


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates, which occur when output is truncated mid-character and cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()
