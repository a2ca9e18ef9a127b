"""Skew-resistant joins and prefix sums, for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from logscope.session import materialize, session_setting

BROADCAST_BYTES = 16 << 20
# Maximum number of keys to salt. Any other key holds less than 1/_MAX_HOT_KEYS of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder and let Spark clean up the upstream shuffle files."""
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(rows.select("*"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a variant of ``name`` that does not collide with any column of ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``keys``, using null-safe equality.

    The lookup table is broadcast if its estimated size is small. Otherwise both sides are shuffled, and hot keys are
    salted with a hash of ``salt_by``. Both sides may be evaluated twice, so materialize expensive inputs first.
    """
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return _join(rows, broadcast(lookup), keys, how)
    fanout_col = unique_column_name("ways", rows, lookup)
    salt_col = unique_column_name("salt", rows, lookup)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_fanouts = rows.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_SALT).alias(fanout_col)
    )
    hot_keys = broadcast(
        checkpoint_and_release(
            key_fanouts.filter(col(fanout_col) > 1)
            .orderBy(desc(fanout_col))
            .limit(_MAX_HOT_KEYS)
        )
    )
    num_salts = least(coalesce(fanout_col, lit(1)), lit(num_partitions))
    rows = _join(rows, hot_keys, keys, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), num_salts)
    )
    lookup = _join(lookup, hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        rows.drop(fanout_col),
        lookup.drop(fanout_col).hint("merge"),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def with_prefix_sum(
    rows: DataFrame,
    value: Column,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``value`` within each ``by`` group.

    The rows are range-partitioned and summed in parallel, and each partition is offset by the totals of the preceding
    ones, so no task has to hold a whole group. ``rows`` is evaluated twice, once to sample the range boundaries.
    """
    partition_col = unique_column_name("part", rows)
    offset_col = unique_column_name("carried", rows)
    partitioned = checkpoint_and_release(
        rows.repartitionByRange(*by, *order).withColumn(
            partition_col, spark_partition_id()
        )
    )
    totals = partitioned.groupBy(partition_col, *by).agg(F.sum(value).alias(offset_col))
    offsets = totals.withColumn(
        offset_col, _sum_preceding(col(offset_col), by, [partition_col])
    )
    local_sum = _sum_preceding(value, [partition_col, *by], order)
    return (
        _join(partitioned, offsets, [partition_col, *by], "inner")
        .withColumn("before", col(offset_col) + local_sum)
        .drop(partition_col, offset_col)
    )


def _sum_preceding(
    value: Column, by: Sequence[str], order: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(f"other_{key}", rows, lookup) for key in keys
    }
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size, in Spark's row format, of a DataFrame with a flat schema."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [coalesce(octet_length(name), lit(0)) for name in variable_width_cols]
    return df.agg(F.sum(sum(lengths, lit(8 * (len(df.columns) + 1))))).first()[0] or 0
