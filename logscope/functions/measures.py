"""Mergeable aggregates for two-phase aggregation.

Operators that split a skewed group by minute or by value range take measures instead of plain aggregate columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

# A quantile sketch of this size is exact up to 1,200 values; beyond that, its rank error rarely exceeds 0.25%.
_QUANTILE_SKETCH_SIZE = 1200


class Measure(NamedTuple):
    """A two-phase aggregate: ``partial`` aggregates rows and ``merge`` combines a column of partial results."""

    partial: Column
    merge: Callable[[str], Column]


Measures = Mapping[str, Measure]


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    return Measure(count("*") if condition is None else count_if(condition), F.sum)


def sum_measure(value: Column | str) -> Measure:
    """Return a measure for the sum of the non-null values."""
    return Measure(F.sum(value), F.sum)


def min_measure(value: Column | str) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(F.min(value), F.min)


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(F.max(value), F.max)


def quantile_sketch(value: Column | str) -> Measure:
    """Return a measure that builds a KLL sketch of integers. Query it with :func:`sketch_percentiles`."""
    return Measure(
        kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE),
        lambda sketch_col: kll_merge_agg_bigint(sketch_col, _QUANTILE_SKETCH_SIZE),
    )


def sketch_percentiles(
    sketch_col: str, percentiles: Sequence[int] = (50, 95, 99)
) -> list[Column]:
    """Return percentile columns (``p50``, ``p95``, etc.) from a sketch, which must not be empty."""
    values = kll_sketch_get_quantile_bigint(
        sketch_col, lit([percentile / 100 for percentile in percentiles])
    )
    return [
        values[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def partial_aggregates(measures: Measures) -> list[Column]:
    """Return the aggregate columns that compute partial results for ``measures`` from input rows."""
    return [measure.partial.alias(name) for name, measure in measures.items()]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return the aggregate columns that merge the results of :func:`partial_aggregates`, under the same names."""
    return [measure.merge(name).alias(name) for name, measure in measures.items()]
