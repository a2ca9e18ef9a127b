"""Regression tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from logscope import schemas
from logscope.functions.measures import count_measure
from logscope.functions.times import MINUTE, timestamp_literal, add_micros
from logscope.operators import (
    detection,
    evidence,
    health,
    ingest,
    intervals,
    replay,
    reports,
    similarity,
    traces,
)
from logscope.plans import maintenance
from logscope.queries.snapshot import AS_OF, incidents, logs, read_table
from logscope.rules import ERROR_RULE, LATENCY_RULE
from logscope.session import materialize, session_setting
from tests.builders import minutes_ago, error, make_dataframe, make_incident, log
from tests.compare import (
    assert_same_rows,
    collect_sorted_column,
    get_physical_plan,
    collect_rows,
)
from tests.shuffles import collect_shuffles


def get_parquet_scans(df) -> list[dict[str, str]]:
    """Return the properties of each Parquet scan in the physical plan."""
    blocks = re.findall(
        r"\(\d+\) Scan parquet.*?\n\n", get_physical_plan(df, "formatted"), re.DOTALL
    )
    return [dict(re.findall(r"^(\w+): (.*)$", block, re.MULTILINE)) for block in blocks]


def make_constant_rate_logs(spark, num_rows):
    """Generate synthetic logs for a single service at one row per millisecond."""
    ts = add_micros(timestamp_literal(AS_OF), -col("id") * 1000)
    constants = {
        "service": "cart",
        "severity": "ERROR",
        "error_signature": "A",
        "latency_ms": 500,
    }
    columns = {name: lit(value) for name, value in constants.items()}
    return spark.range(num_rows).withColumns({"ts": ts, "ingested_at": ts, **columns})


def get_shuffle_partition_counts(df, key) -> list[int]:
    """Return the partition count of each shuffle whose last key is ``key`` and that AQE cannot coalesce."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            rf"{key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
        )
    ]


def test_ingest_avoids_shuffles_and_repeated_json_parsing(spark, sample):
    plan = get_physical_plan(
        ingest.filter_valid(
            ingest.check_log_envelopes(read_table(spark, sample, "log_envelopes"))
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(") == 3


def test_detector_uses_pruning_predicate_pushdown_and_partial_aggregation(spark, store):
    store.logs.append(make_dataframe(spark, [log(), log(minutes_ago(5000))]))
    spikes_df = detection.error_spikes(store.logs.read(), AS_OF)
    (scan,) = get_parquet_scans(spikes_df)
    assert scan["ReadSchema"] == "struct<ts:timestamp,service:string,severity:string>"
    assert ">= 2025-06-11" in scan["PartitionFilters"]
    assert (
        "GreaterThanOrEqual(ts," in scan["PushedFilters"]
        and "LessThan(ts," in scan["PushedFilters"]
    )
    assert re.findall("HashAggregate|Exchange", get_physical_plan(spikes_df)) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_replay_scans_logs_once_and_does_not_partition_by_service_alone(spark, sample):
    findings_df = replay.run_rolling_detection(logs(spark, sample), ERROR_RULE)
    assert len(get_parquet_scans(findings_df)) == 1
    assert not re.search(
        r"hashpartitioning\(service#\d+, \d+\)", get_physical_plan(findings_df)
    )


def test_late_data_comparison_does_not_shuffle_ticks(spark, awkward):
    shuffles = collect_shuffles(replay.late_data_alert_changes(logs(spark, awkward)))
    assert shuffles and not any("tick" in shuffle.columns for shuffle in shuffles)


@pytest.mark.parametrize(
    "job", [replay.late_data_alert_changes, replay.threshold_backtest]
)
def test_per_tick_error_count_partitions_scale_with_input_size(spark, job):
    (small_count,), (large_count,) = (
        get_shuffle_partition_counts(
            job(make_constant_rate_logs(spark, num_rows)), "block"
        )
        for num_rows in (20_000_000, 60_000_000)
    )
    assert large_count == 3 * small_count


def test_evidence_pushes_down_severity_and_incident_time_filters(spark, sample):
    top_errors_df = evidence.top_errors(
        logs(spark, sample), incidents(spark, sample), AS_OF
    )
    for predicate in (
        "(severity,ERROR)",
        "GreaterThanOrEqual(ts,",
        "LessThanOrEqual(ts,",
    ):
        assert all(
            predicate in scan["PushedFilters"]
            for scan in get_parquet_scans(top_errors_df)
            if "message" in scan["ReadSchema"]
        )
    collect_rows(top_errors_df)
    assert (
        get_physical_plan(top_errors_df)
        .partition("Initial Plan")[0]
        .count("FileScan parquet [ts")
        == 1
    )


@pytest.mark.parametrize("message", ["id", "id div 2"], ids=["unique", "recurring"])
def test_top_errors_shuffle_scales_linearly_for_sustained_fault(spark, message):
    def count_shuffled_rows(num_errors, num_windows):
        logs_df = spark.range(num_errors, numPartitions=4).select(
            add_micros(
                timestamp_literal(minutes_ago(30)),
                pmod(xxhash64("id"), lit(30 * MINUTE)),
            ).alias("ts"),
            expr(f"'order ' || ({message})").alias("message"),
            lit("cart").alias("service"),
            lit("ERROR").alias("severity"),
        )
        windows = [
            {
                "start_ts": minutes_ago(30 - 5 * n / num_windows),
                "end_ts": minutes_ago(5 * n / num_windows),
            }
            for n in range(num_windows)
        ]
        overlapping_incidents_df = make_dataframe(
            spark,
            [make_incident(str(n), **bounds) for n, bounds in enumerate(windows)],
            schemas.INCIDENT,
        )
        top_errors_df = evidence.top_errors(
            logs_df.to(schemas.LOG), overlapping_incidents_df, AS_OF
        )
        return sum(shuffle.rows for shuffle in collect_shuffles(top_errors_df))

    # Disable auto-broadcast: only the smaller case would skip a shuffle, making the counts incomparable.
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        small_count = count_shuffled_rows(20_000, 50)
        large_count = count_shuffled_rows(80_000, 200)
    assert small_count < 4 * 20_000 and large_count < 4.5 * small_count


def test_percentiles_shuffle_only_values_in_target_buckets(spark):
    logs_df = spark.range(200_000).select(
        lit("cart").alias("service"),
        add_micros(timestamp_literal(AS_OF), -col("id") * 997).alias("ts"),
        timestamp_literal(AS_OF).alias("ingested_at"),
    )
    lag_df = health.ingest_lag(logs_df)
    assert max(shuffle.rows for shuffle in collect_shuffles(lag_df)) < 1000
    assert collect_sorted_column(lag_df, "p50_lag_us") == [99_999 * 997]


def test_quality_profile_does_not_shuffle_message_column(spark, sample):
    shuffles = collect_shuffles(health.log_quality_profile(logs(spark, sample)))
    assert shuffles and not any("message" in shuffle.columns for shuffle in shuffles)


def test_compaction_shuffles_once_and_preaggregates_duplicate_bursts(
    spark, awkward, monkeypatch
):
    logs_df = logs(spark, awkward)
    assert [
        shuffle.rows for shuffle in collect_shuffles(maintenance.compacted(logs_df))
    ] == [logs_df.count()]

    monkeypatch.setattr(maintenance, "_STORM_ROWS", 1000)
    compacted_df = maintenance.compacted(
        logs_df.union(make_dataframe(spark, [log()] * 20_000))
    )
    assert (
        sum(shuffle.rows for shuffle in collect_shuffles(compacted_df))
        < 2 * logs_df.count()
    )
    assert (
        sum(collect_sorted_column(compacted_df, "copies")) == logs_df.count() + 20_000
    )


def test_high_fanout_trace_is_not_expanded_per_incident(spark):
    services = sorted(f"service {n}" for n in range(1000))
    rows = [
        error(minutes_ago(2 + repeat / 10), service=name, trace_id="hot")
        for name in services
        for repeat in range(20)
    ]
    rows += [
        error(minutes_ago(2), service=services[0], trace_id=f"own {n}")
        for n in range(500)
    ]
    incidents_df = make_dataframe(
        spark,
        [make_incident(name, service=name) for name in services],
        schemas.INCIDENT,
    )
    impact_df = traces.impacted_services(
        make_dataframe(spark, rows), incidents_df, AS_OF
    )
    assert sum(shuffle.rows for shuffle in collect_shuffles(impact_df)) < 2 * len(rows)
    assert collect_sorted_column(impact_df, "failed_traces") == [1] * 999 + [501]
    assert all(row["impacted_services"] == services for row in collect_rows(impact_df))


def test_signature_shared_by_all_incidents_does_not_cause_join_explosion(spark):
    start_times = [minutes_ago(60 * hours) for hours in range(2000, 0, -1)]
    rows = [
        error(start, error_signature=name)
        for n, start in enumerate(start_times)
        for name in ("common", f"own {n}")
    ]
    incident_rows = [
        make_incident(
            f"{n:04}",
            start_ts=start,
            end_ts=start,
            ai_status="PENDING" if n % 2 else "COMPLETED",
        )
        for n, start in enumerate(start_times)
    ]
    matches_df = similarity.similar_incidents(
        make_dataframe(spark, rows),
        make_dataframe(spark, incident_rows, schemas.INCIDENT),
        AS_OF,
    )
    assert max(shuffle.rows for shuffle in collect_shuffles(matches_df)) < 2 * len(rows)
    expected = {
        (n, rank, n + 1 - 2 * rank)
        for n in range(1, 2000, 2)
        for rank in (1, 2, 3)
        if n + 1 >= 2 * rank
    }
    assert {
        (int(row["id"]), row["rank"], int(row["similar_id"]))
        for row in collect_rows(matches_df)
    } == expected


@pytest.mark.parametrize(
    ("limit", "join"), [(2**30, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_windows_are_broadcast_only_within_size_limit(
    spark, sample, monkeypatch, limit, join
):
    monkeypatch.setattr(intervals, "_MAX_BROADCAST_BYTES", limit)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1g"):
        plan = get_physical_plan(
            intervals.build_distinct_window_join(incidents(spark, sample)).pairs(
                logs(spark, sample)
            )
        )
    assert re.findall(r"\w+Join", plan) == [join]


def test_shuffled_window_join_splits_skewed_partition(spark, monkeypatch):
    monkeypatch.setattr(intervals, "_MAX_BROADCAST_BYTES", 0)
    logs_df = spark.range(50_000, numPartitions=8).select(
        lit("cart").alias("service"),
        add_micros(timestamp_literal(minutes_ago(3)), col("id")).alias("ts"),
    )
    window_join = intervals.build_distinct_window_join(
        make_dataframe(spark, [make_incident("a")], schemas.INCIDENT)
    )
    with (
        session_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        counts_df = window_join.aggregate(logs_df, {"count": count_measure()})
        assert collect_sorted_column(counts_df, "count") == [50_000]
    assert "skew=true" in get_physical_plan(counts_df)


def test_latest_row_queries_avoid_global_sort(spark, sample):
    for latest_df in (
        reports.list_incidents(incidents(spark, sample)),
        reports.latest_logs(logs(spark, sample)),
    ):
        plan = get_physical_plan(latest_df)
        assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_materialize_does_not_cache_on_executors(spark):
    java_context = spark.sparkContext._jsc
    initial_rdd_count = java_context.getPersistentRDDs().size()
    df = materialize(spark.range(10))
    assert (df.count(), java_context.getPersistentRDDs().size()) == (
        10,
        initial_rdd_count,
    )


def test_result_survives_loss_of_shuffle_output_and_cached_blocks(spark, awkward):
    outages_df = traces.outage_groups(
        logs(spark, awkward), incidents(spark, awkward), AS_OF
    )
    expected = collect_rows(outages_df)
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert_same_rows(outages_df, expected)
