"""Tests that compare percentile, window and graph operators with brute-force implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from logscope.functions.measures import count_measure
from logscope.functions.times import MINUTE
from logscope.operators import graphs, intervals
from logscope.operators.percentiles import summarize_with_percentiles
from logscope.queries import traces, traces_sql
from logscope.schemas import LONG, TEXT, TIME, build_schema
from logscope.session import session_setting
from tests.builders import ONE_MICROSECOND, minutes_ago, make_dataframe, log
from tests.compare import assert_same_rows, collect_rows_by_key, run_sql

WINDOW_SCHEMA = build_schema(id=LONG, service=TEXT, start_ts=TIME, end_ts=TIME)
EDGE_SCHEMA = build_schema(node=TEXT, next=TEXT, weight=LONG)


@pytest.mark.parametrize(
    ("band_bits", "finer_bits", "broadcast_bytes"),
    [(0, [4, 30], 2**30), (3, [9], -1), (5, [], 2**30), (20, [], -1)],
)
def test_percentiles_are_exact(
    spark, monkeypatch, band_bits, finer_bits, broadcast_bytes
):
    monkeypatch.setattr(
        "logscope.operators.joins._MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(0)
    groups = {
        f"size {size}": [rng.randint(-(10**6), 10**9) for _ in range(size)]
        for size in range(1, 102, 4)
    }
    groups |= {
        None: [7] * 99 + [8],
        "no values": [None] * 2,
        "extreme": [-(2**63), 0, 2**63 - 2, 2**63 - 1, None],
    }
    groups["one band"] = list(range(10**9, 10**9 + 200))
    input_df = make_dataframe(
        spark,
        [{"key": k, "n": n} for k, values in groups.items() for n in values],
        build_schema(key=TEXT, n=LONG),
    )

    expected = []
    for key, values in groups.items():
        non_null_values = sorted(value for value in values if value is not None)
        percentiles = {
            f"p{p}": (
                non_null_values[-(-len(non_null_values) * p // 100) - 1]
                if non_null_values
                else None
            )
            for p in (1, 50, 95, 100)
        }
        expected.append(
            {"key": key, "samples": len(non_null_values), "rows": len(values)}
            | percentiles
        )
    actual_df = summarize_with_percentiles(
        input_df,
        ["key"],
        "n",
        [1, 50, 95, 100],
        {"rows": count_measure()},
        band_bits,
        finer_bits=finer_bits,
    )
    assert_same_rows(actual_df, expected)


def random_windows(
    rng: random.Random, count: int, span_minutes: int, durations: list[timedelta]
) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(0),
        ONE_MICROSECOND,
        -ONE_MICROSECOND,
        timedelta(seconds=20),
    ]
    starts = [
        minutes_ago(rng.randrange(span_minutes)) + rng.choice(offsets)
        for _ in range(count)
    ]
    ends = [start + rng.choice(durations) + rng.choice(offsets) for start in starts]
    return [
        {"id": n, "service": rng.choice("ab"), "start_ts": starts[n], "end_ts": ends[n]}
        for n in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**30], ids=["shuffled", "broadcast"])
def test_window_join_counts_are_exact_for_any_duration(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(intervals, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    durations = [timedelta(seconds=s) for s in (-60, 0, 20, 60, 180)] + [
        timedelta(days=d) for d in (3, 2000, 10**6)
    ]
    windows = random_windows(rng, 300, 10, durations)
    rows = [
        log(window[bound], service=window["service"])
        for window in windows
        for bound in ("start_ts", "end_ts")
    ]
    counts = {
        w["id"]: sum(
            row["service"] == w["service"] and w["start_ts"] <= row["ts"] <= w["end_ts"]
            for row in rows
        )
        for w in windows
    }
    expected = [
        {"id": window_id, "count": count}
        for window_id, count in counts.items()
        if count
    ]
    logs_df = make_dataframe(spark, rows)
    windows_df = make_dataframe(spark, windows, WINDOW_SCHEMA)
    window_counts_df = intervals.build_distinct_window_join(windows_df).aggregate(
        logs_df, {"count": count_measure()}
    )
    assert_same_rows(
        windows_df.join(window_counts_df, intervals.WINDOW_COLUMNS).select(
            "id", "count"
        ),
        expected,
    )
    assert_same_rows(
        intervals.WindowJoin(windows_df).pairs(logs_df).groupBy("id").count(), expected
    )


@pytest.mark.parametrize("gap_minutes", [0, 5, 90])
def test_windows_merge_across_hour_boundaries(spark, gap_minutes):
    windows = random_windows(
        random.Random(0),
        400,
        20_000,
        [timedelta(minutes=m) for m in (1, 1, 5, 30, 60, 300)],
    )
    expected = []
    for window in sorted(windows, key=lambda w: (w["service"], w["start_ts"])):
        merge_cutoff = window["start_ts"] - timedelta(minutes=gap_minutes)
        if (
            not expected
            or expected[-1]["service"] != window["service"]
            or expected[-1]["end_ts"] < merge_cutoff
        ):
            expected.append(
                {name: window[name] for name in WINDOW_SCHEMA.names[1:]} | {"count": 0}
            )
        expected[-1] |= {
            "end_ts": max(expected[-1]["end_ts"], window["end_ts"]),
            "count": expected[-1]["count"] + 1,
        }
    windows_df = make_dataframe(spark, windows, WINDOW_SCHEMA)
    actual_df = intervals.merge_windows(
        windows_df, ["service"], {"count": count_measure()}, gap_minutes * MINUTE
    )
    assert_same_rows(actual_df, expected)


def test_long_chains_and_hot_keys_each_form_one_connected_component(spark, monkeypatch):
    """Limit each task to a few edges at a time so that components must be merged by the distributed iterations."""
    monkeypatch.setattr(graphs, "_BATCHES_PER_CHUNK", 1)
    nodes = [f"{n:04d}" for n in random.Random(0).sample(range(1000), 400)]
    chain_nodes = nodes[:100]
    hot_key_nodes = nodes[100:-1]
    rows = [
        {"node": node, "key": pair[0]}
        for pair in pairwise(chain_nodes)
        for node in pair
    ]
    rows += [{"node": node, "key": "hot"} for node in hot_key_nodes] + [
        {"node": nodes[-1], "key": "alone"}
    ] * 2
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        actual_df = graphs.components_by_shared_key(
            make_dataframe(spark, rows, build_schema(node=TEXT, key=TEXT)),
            "node",
            "key",
        )
    expected = [
        {"node": node, "component": min(component)}
        for component in (chain_nodes, hot_key_nodes)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(actual_df, expected)


def test_search_finds_shortest_paths_in_cyclic_graph(spark):
    edges_df = make_dataframe(
        spark,
        [
            {"node": src, "next": dst}
            for src, dst in ["bc", "ac", "cd", "da", "de", "be", "xa"]
        ],
        EDGE_SCHEMA,
    )
    sources_df = make_dataframe(
        spark, [{"node": node} for node in "abbz"], build_schema(node=TEXT)
    )
    actual = collect_rows_by_key(
        graphs.shortest_hop_counts(sources_df, edges_df), "node"
    )
    reachable = {node: (row["hops"], row["source"]) for node, row in actual.items()}
    assert reachable == {
        "a": (0, "a"),
        "b": (0, "b"),
        "c": (1, "a"),
        "d": (2, "a"),
        "e": (1, "b"),
        "z": (0, "z"),
    }


def solve_page_rank(edges: list[tuple[str, str, int]]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[nodes.index(src), nodes.index(dst)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_page_rank_handles_dangling_nodes_and_closed_cycles(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "d", 1), ("d", "b", 1), ("x", "y", 2)]
    actual = collect_rows_by_key(
        graphs.page_rank(
            make_dataframe(
                spark,
                [dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges],
                EDGE_SCHEMA,
            )
        ),
        "node",
    )
    assert {node: row["score"] for node, row in actual.items()} == pytest.approx(
        solve_page_rank(edges), abs=1e-9
    )


def test_culprit_scores_match_exact_page_rank(spark, sample):
    service_calls = run_sql(sample, traces_sql.SERVICE_HANDOFFS)
    failure_edges = [
        (row["caller"], row["callee"], row["both_failed"])
        for row in service_calls
        if row["both_failed"]
    ]
    weighted_in_degree = defaultdict(int)
    for _, callee, weight in failure_edges:
        weighted_in_degree[callee] += weight
    actual = collect_rows_by_key(traces.culprit_ranking(spark, sample), "service")
    assert {name: row["score"] for name, row in actual.items()} == pytest.approx(
        solve_page_rank(failure_edges), abs=1e-9
    )
    assert all(
        row["blamed"] == weighted_in_degree[name] for name, row in actual.items()
    )
