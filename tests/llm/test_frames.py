"""Tests for the shared lookup join, prefix sum, text batching and task file helpers."""

import operator
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from logscope.llm import frames, task_files, texts
from logscope.llm.arrays import scan
from tests.compare import collect_sorted_column, collect_rows


def test_lookup_join_is_null_safe_and_spreads_hot_key_across_partitions(
    spark, either_join
):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 50) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (3, "three")], "key long, name string"
    )
    joined_df = frames.join_lookup(df, lookup_df, ["key"], col("id")).withColumn(
        "task", spark_partition_id()
    )
    result = collect_rows(joined_df)
    assert collect_sorted_column(result, "id") == list(range(9000))
    assert all(
        row["name"] == {None: "hot", 3: "three"}.get(row["key"]) for row in result
    )
    assert len({row["task"] for row in result if row["name"] == "hot"}) >= 4


def test_prefix_sum_continues_across_range_partitions(spark, either_join):
    df = spark.range(3000).selectExpr(
        "id", "id % 7 AS value", "IF(id % 10 > 0, NULL, 'small') AS part"
    )
    result = sorted(
        collect_rows(frames.with_prefix_sum(df, col("value"), ["id"], by=["part"])),
        key=lambda row: row["id"],
    )
    for group in (None, "small"):
        group_rows = [row for row in result if row["part"] == group]
        assert [row["before"] for row in group_rows] == list(
            accumulate((row["value"] for row in group_rows[:-1]), initial=0)
        )


def test_scan_matches_accumulate_for_varying_array_lengths(spark):
    df = spark.createDataFrame(
        [([(7 * i) % 11 for i in range(size)],) for size in range(35)],
        "values array<int>",
    )
    scanned_df = df.withColumns(
        {
            "sums": scan(df["values"], operator.add),
            "peaks": scan(df["values"], greatest),
        }
    )
    for row in collect_rows(scanned_df):
        assert (row["sums"], row["peaks"]) == (
            list(accumulate(row["values"])),
            list(accumulate(row["values"], max)),
        )


def test_ranges_by_size_cover_all_items_and_isolate_oversized_items():
    assert list(texts.iter_ranges_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(texts.iter_ranges_by_size(np.array([], int), 10)) == []


def test_cache_stays_bounded_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(texts, "_MEMO_ENTRIES", 10)
    cache = {}
    for start in range(0, 100, 4):
        numbers = list(range(start, start + 8))
        assert (
            texts.get_or_compute(
                cache,
                [b"%d" % number for number in numbers],
                lambda keys: map(int, keys),
            )
            == numbers
        )
        assert len(cache) <= 10


def test_prefix_sum_is_correct_after_shuffle_output_loss(spark, either_join):
    prefix_sums_df = frames.with_prefix_sum(
        spark.range(5000, numPartitions=7), lit(1), ["id"]
    )
    collect_rows(prefix_sums_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert all(row["before"] == row["id"] for row in collect_rows(prefix_sums_df))


def test_interrupted_write_leaves_no_output_file_and_can_be_retried(spark, tmp_path):
    path = task_files.qualify_path(spark, f"{tmp_path}/part")
    with pytest.raises(InterruptedError), task_files.create_file(path) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with task_files.create_file(path) as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"
