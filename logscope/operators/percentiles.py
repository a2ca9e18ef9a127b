"""Exact nearest-rank percentiles, computed without collecting a group's values in a single task.

Spark's exact percentiles hold all distinct values of a group in the memory of one task. This module first builds a
histogram with a bounded number of logarithmic buckets (*bands*). Cumulative counts identify the band that contains the
target rank, and only the rows in that band are searched further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from logscope.functions.measures import Measures, partial_aggregates
from logscope.functions.times import truncating_div
from logscope.operators.joins import fits_broadcast, join_null_safe
from logscope.session import materialize

# With five bits a band is 3% wide, and all 64-bit numbers fall into fewer than 3,000 bands.
BAND_BITS = 5


def value_band(value: Column, bits: int = BAND_BITS) -> Column:
    """Return a value's logarithmic band index. Bands preserve order, and each extra bit halves their width."""
    return (signum(value) * floor(log1p(F.abs(value.cast("double"))) * 2**bits)).cast(
        "long"
    )


def nearest_rank(samples: Column, percent: Column | int) -> Column:
    """Return ``ceil(samples * percent / 100)``, using integer arithmetic to avoid rounding errors."""
    return truncating_div(samples * percent + 99, 100)


def find_row_at_rank(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row in each group that contains item number ``rank``, where each row represents ``weight`` items.

    The returned ``rank`` is relative to that row. An empty group (rank 0, weight 0) keeps its row.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    relative_ranks = counts.withColumn(
        "rank", col("rank") - F.sum("weight").over(cumulative_window) + col("weight")
    )
    return relative_ranks.filter(
        "rank BETWEEN 1 AND weight OR (rank = 0 AND weight = 0)"
    ).drop("weight")


def summarize_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    measures: Measures,
    band_bits: int = BAND_BITS,
    copies: str | None = None,
    finer_bits: Sequence[int] = (),
) -> DataFrame:
    """Compute each group's ``measures``, ``samples`` (non-null count) and exact percentiles ``p<percent>``.

    Keys may be null, and a group without values has null percentiles. For high-cardinality data, where one band could
    hold millions of distinct values, ``finer_bits`` refines the band in steps, at the cost of one scan each. ``copies``
    names a column of row weights (the number of times each row counts).
    """
    group_window = Window.partitionBy(*keys)
    search_keys = [*keys, "percent"]
    weight = (
        count(value_col)
        if copies is None
        else F.sum(when(isnotnull(value_col), col(copies)).otherwise(0))
    )
    band = value_band(col(value_col), band_bits)
    histogram = (
        rows.groupBy(*keys, band.alias("band"))
        .agg(weight.alias("weight"), *partial_aggregates(measures))
        .withColumns(
            {"samples": F.sum("weight").over(group_window)}
            | {
                name: measure.merge(name).over(group_window)
                for name, measure in measures.items()
            }
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", nearest_rank(col("samples"), col("percent")))
    )
    target_bands = find_row_at_rank(histogram, search_keys, "band")
    for finer_band in [
        *(value_band(col(value_col), bits) for bits in finer_bits),
        col(value_col),
    ]:
        target_bands = materialize(target_bands)
        banded_rows = rows.withColumn("band", band)
        band_keys = target_bands.select(*keys, "band")
        # If the keys are too large to broadcast, filter after aggregating to avoid shuffling a hot band's raw rows.
        if fits_broadcast(band_keys):
            banded_rows = join_null_safe(
                banded_rows, broadcast(band_keys), band_keys.columns, "left_semi"
            )
        finer_counts = banded_rows.groupBy(
            *band_keys.columns, finer_band.alias("finer")
        ).agg(weight.alias("weight"))
        sub_bands = (
            join_null_safe(finer_counts, target_bands, band_keys.columns)
            .drop("band")
            .withColumnRenamed("finer", "band")
        )
        target_bands = find_row_at_rank(sub_bands, search_keys, "band")
        band = finer_band
    percentile_cols = [
        F.max(when(col("percent") == percent, col("band"))).alias(f"p{percent}")
        for percent in percents
    ]
    return target_bands.groupBy(*keys, "samples", *measures).agg(*percentile_cols)
