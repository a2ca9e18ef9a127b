"""Helpers for collecting shuffle metrics from a DataFrame's executed plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return the shuffles in its physical plan. Reused exchanges are counted once."""
    df.toArrow()
    shuffles_by_id = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name == "Exchange":
            columns = [
                node.output().apply(i).name() for i in range(node.output().size())
            ]
            shuffles_by_id[node.id()] = Shuffle(
                columns, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return list(shuffles_by_id.values())
