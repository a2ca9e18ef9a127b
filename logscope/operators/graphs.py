"""Graph algorithms implemented as iterative joins. Each runs to convergence and checkpoints intermediate results."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from logscope.session import materialize, register_pickle_by_value

# Edges are contracted in chunks of this many Arrow batches: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_CHECKPOINT_INTERVAL = 10


def components_by_shared_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Find connected components of nodes that share a key, labelling each ``component`` with its smallest node.

    Isolated nodes and the smallest node of each component are omitted. Nodes with the same key are linked to the
    smallest of them rather than pairwise, so the cost stays linear even for hot keys.
    """
    key_parents = (
        rows.groupBy(key)
        .agg(F.min(node).alias("parent"), F.max(node).alias("largest"))
        .filter(col("parent") < col("largest"))
    )
    return connected_components(
        rows.join(key_parents, key).select(node, "parent")
    ).toDF(node, "component")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root node in ``pairs`` (``child``) to the smallest node in its component (``parent``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even for long chains. After each iteration, every task also
    contracts the edges in its own partition, which eliminates most of those iterations.
    """
    register_pickle_by_value()
    endpoints = greatest(*pairs.columns).alias("child"), least(*pairs.columns).alias(
        "parent"
    )
    edges = pairs.select(*endpoints).filter("child > parent").distinct()
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_chunks, edges.schema.toNullable())
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def shortest_hop_counts(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` (``node``) along ``edges`` (``node``, ``next``).

    Returns every reachable ``node`` with its minimum ``hops`` and the smallest ``source`` at that distance.
    """
    edges = materialize(edges)
    frontier = materialize(
        sources.distinct().select(
            "node", lit(0).alias("hops"), col("node").alias("source")
        )
    )
    levels = [frontier]
    while not frontier.isEmpty():
        frontier = materialize(
            frontier.join(edges, "node")
            .groupBy(col("next").alias("node"))
            .agg(lit(len(levels)).alias("hops"), F.min("source").alias("source"))
            .join(reduce(DataFrame.union, levels), "node", "left_anti")
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in ``edges`` (``node``, ``next``, ``weight``).

    Scores sum to 1, and dangling nodes distribute theirs over all nodes. Iteration stops once the L1 change per step
    is within ``tolerance`` relative to the total score. ``edges`` is read several times, so materialize it if it is
    expensive to compute.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1")
    transitions = materialize(_transition_probabilities(edges, damping))
    # All scores start at 1. The change per step follows the same recurrence as the score.
    state = transitions.groupBy(col("to").alias("at")).agg(
        F.sum("chance").alias("score"), (F.sum("chance") - 1).alias("change")
    )
    weighted_sums = [
        F.sum(col(name) * col("chance")).alias(name) for name in ("score", "change")
    ]
    destination = col("to").alias("at")
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state = (
                transitions.join(state.hint("shuffle_hash"), "at")
                .groupBy(destination)
                .agg(*weighted_sums)
            )
        state = materialize(state)
        nodes = state.filter(isnotnull("at.node"))
        total_score, total_change = nodes.agg(
            F.sum("score"), F.sum(F.abs("change"))
        ).first()
        if total_score is None or total_change <= tolerance * total_score:
            return nodes.select(
                "at.node", (col("score") / (total_score or 1)).alias("score")
            )


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Build the PageRank transition matrix: the probability (``chance``) of moving from state ``at`` to ``to``.

    Teleportation is routed through a virtual hub whose node is null. This preserves the score ratios and avoids a
    global sum in every iteration. The hub has a self-loop with probability 0.5 so the random walk cannot oscillate.
    """
    endpoints = edges.select("node", "weight").union(edges.select("next", lit(0)))
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("total"))
    node = col("node")
    hub = lit(None).cast(edges.schema["node"].dataType)

    def build_transitions(
        df: DataFrame, src: Column, dst: Column, probability: Column
    ) -> DataFrame:
        states = struct(src.alias("node")).alias("at"), struct(dst.alias("node")).alias(
            "to"
        )
        return df.select(*states, probability.alias("chance"))

    return reduce(
        DataFrame.union,
        [
            build_transitions(
                edges.join(nodes, "node"),
                node,
                col("next"),
                damping * col("weight") / col("total"),
            ),
            build_transitions(
                nodes, node, hub, when(col("total") > 0, 1 - damping).otherwise(1.0)
            ),
            build_transitions(nodes, hub, node, lit(0.5 / max(nodes.count(), 1))),
            build_transitions(
                edges.sparkSession.range(1, numPartitions=1), hub, hub, lit(0.5)
            ),
        ],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, counting both the child and the parent side."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each child to the smallest neighbour of its parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF("parent", "smallest")
    rewired = edges.join(min_parents, "parent", "left").select(
        "child", coalesce("smallest", "parent").alias("parent")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return (
        edges.join(min_parents, "child")
        .select(child.alias("child"), col("smallest").alias("parent"))
        .distinct()
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bounded chunk of edges, linking nodes to the smallest node in their local component."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("child", "parent") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"child": nodes.take(children), "parent": nodes.take(root[children])}
        )
