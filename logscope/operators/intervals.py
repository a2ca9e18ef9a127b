"""Operators on time windows with inclusive bounds ``start_ts`` and ``end_ts``.

The data is skewed: a few high-volume services account for most logs and many overlapping windows. Partition keys
therefore include a time slot rather than the service alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from logscope.functions.measures import Measures, merge_aggregates, partial_aggregates
from logscope.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    add_micros,
    time_bucket_index,
    time_bucket_start,
)
from logscope.session import materialize

# Columns used to match log rows to a window.
WINDOW_COLUMNS = ["service", "start_ts", "end_ts"]

# Slot width of each grid, as a multiple of the finest. With one-minute slots, the coarser widths range from three
# days to decades.
_GRID_SCALES = (1, 2**12, 2**18, 2**24)
_MAX_BROADCAST_BYTES = 64 * 2**20


class WindowJoin:
    """Range join of rows to the windows containing their ``ts``, run as an equi-join on ``keys`` and a time slot.

    Each window is exploded into slots on the coarsest grid whose slot width does not exceed the window length, so
    even an effectively unbounded window yields few slots. Each row probes one slot per grid in use, normally only
    the finest. ``slot_minutes`` only affects performance, which is best when a typical window spans a few slots.

    The windows are sized eagerly and broadcast only if small, because Spark's size estimate ignores the explode.
    Rows are pre-filtered to the windows' overall time range. Inverted windows match no rows.
    """

    def __init__(
        self,
        windows: DataFrame,
        keys: Sequence[str] = ("service",),
        slot_minutes: int = 10,
    ):
        self._columns, self._keys = windows.columns, keys
        finest_width, *coarser_widths = (
            slot_minutes * MINUTE * scale for scale in _GRID_SCALES
        )
        duration = micros_between("start_ts", "end_ts")
        slot_width = greatest(
            lit(finest_width),
            *(when(duration >= width, width) for width in coarser_widths),
        )
        valid_windows = materialize(
            windows.filter("start_ts <= end_ts").withColumn("_grid", slot_width)
        )

        first_slot = _grid_slot("start_ts")
        last_slot = _grid_slot("end_ts")
        self._listed = valid_windows.withColumn(
            "_slot", explode(sequence(first_slot, last_slot))
        )
        size_bytes, self._grids, *self._span = valid_windows.agg(
            F.sum(
                (last_slot - first_slot + 1)
                * octet_length(to_json(struct(*windows.columns)))
            ),
            collect_set("_grid"),
            F.min(unix_micros("start_ts")),
            F.max(unix_micros("end_ts")),
        ).first()
        self._strategy = (
            "broadcast" if (size_bytes or 0) <= _MAX_BROADCAST_BYTES else "merge"
        )

    def pairs(self, rows: DataFrame) -> DataFrame:
        """Join each row to every window that contains it."""
        return (
            self._join(rows, self._listed)
            .filter("ts BETWEEN start_ts AND end_ts")
            .drop("_grid", "_slot")
        )

    def aggregate(
        self, rows: DataFrame, measures: Measures, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``measures`` for each non-empty window, grouped by the row columns in ``by``.

        A sustained failure produces many overlapping windows, and :meth:`pairs` would fan each row out to all of
        them. Instead, windows are split into *pieces* at slot boundaries. Rows are aggregated once per distinct
        piece, and the partial aggregates are merged per window. The windows must not contain duplicates.
        """
        # Grouping by slot too would tie the aggregation to the join's partitioning and prevent splitting skewed
        # partitions.
        piece_keys = [*self._keys, "_grid", "_from", "_to"]
        pieces = self._pieces()
        return (
            self._join(rows, pieces.select(*piece_keys, "_slot").distinct())
            .filter("ts BETWEEN _from AND _to")
            .groupBy(*piece_keys, *by)
            .agg(*partial_aggregates(measures))
            .join(pieces.hint(self._strategy), piece_keys)
            .groupBy(*self._columns, *by)
            .agg(*merge_aggregates(measures))
        )

    def most_frequent(
        self, rows: DataFrame, by: Sequence[str], limit: int
    ) -> DataFrame:
        """Return each window's top ``limit`` groups, with ``occurrences`` and ``rank``. Ties are broken by ``by``.

        Groups can have high cardinality (e.g. messages containing ids), so merging pieces would fan nearly every row
        out to every window. Instead, a group is pruned from a segment if ``limit`` other groups each have more rows
        in that segment than it has in total. It cannot reach the top of any window covering that segment, so pruning
        does not affect the returned counts. Each remaining group is joined to all its windows in a single task, and
        only each task's top groups are shuffled.

        If a window has a ``known_at``, only rows with an earlier ``ingested_at`` are counted.
        """

        def build_sort_key(count: Column) -> Column:
            fields = [
                -count,
                *(field for name in by for field in (isnull(name), col(name))),
            ]
            return struct(
                *(field.alias(f"_{index}") for index, field in enumerate(fields))
            )

        def select_top_groups(
            groups: DataFrame, partition_keys: Sequence[str]
        ) -> DataFrame:
            rank_window = Window.partitionBy(*partition_keys).orderBy(
                desc("occurrences"), *map(asc_nulls_last, by)
            )
            return groups.withColumn("rank", row_number().over(rank_window)).filter(
                col("rank") <= limit
            )

        segment_keys = [*self._keys, "_grid", "_from"]
        counts = self._count_in_segments(rows, by)
        cutoff_groups = select_top_groups(
            counts.filter(isnull("_late")), segment_keys
        ).filter(col("rank") == limit)
        thresholds = cutoff_groups.select(
            *segment_keys, build_sort_key(col("occurrences")).alias("_bar")
        )
        candidates = (
            counts.join(thresholds, segment_keys, "left")
            .withColumn(
                "_total",
                F.sum("occurrences").over(Window.partitionBy(*self._keys, *by)),
            )
            .filter(isnull("_bar") | (build_sort_key(col("_total")) <= col("_bar")))
        )
        return select_top_groups(self._add_up(candidates, by), self._columns)

    def count(self, rows: DataFrame) -> DataFrame:
        """Count rows per non-empty window as ``occurrences``, applying ``known_at`` as in :meth:`most_frequent`."""
        return self._add_up(self._count_in_segments(rows, []), [])

    def _count_in_segments(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count rows per group in the disjoint *segments* between piece boundaries, so each counts once per grid.

        Rows that arrived too late for at least one window in their slot are also grouped by ingestion time, ``_late``.
        """
        slot_keys = [*self._keys, "_grid", "_slot"]
        has_known_at = "known_at" in self._columns
        slot_window = Window.partitionBy(*slot_keys)
        segments = (
            self._pieces()
            .withColumn("_from", explode(array("_from", add_micros("_to", 1))))
            .groupBy(*slot_keys, "_from")
            .agg(F.min("known_at" if has_known_at else "_from").alias("_known"))
            .withColumn("_known", F.min("_known").over(slot_window))
            .withColumn("_until", lead("_from").over(slot_window.orderBy("_from")))
        )
        late_ts = (
            when(col("ingested_at") >= col("_known"), col("ingested_at"))
            if has_known_at
            else lit(None)
        )
        return (
            self._join(rows, segments)
            .filter("ts >= _from AND ts < _until")
            .groupBy(
                *self._keys,
                "_grid",
                "_from",
                late_ts.cast("timestamp").alias("_late"),
                *by,
            )
            .agg(F.count("*").alias("occurrences"))
        )

    def _add_up(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        is_on_time = (
            "_late IS NULL OR _late < known_at"
            if "known_at" in self._columns
            else "true"
        )
        return (
            counts.withColumn("_slot", _grid_slot("_from"))
            .join(self._listed.hint(self._strategy), [*self._keys, "_grid", "_slot"])
            .filter("_from BETWEEN start_ts AND end_ts")
            .filter(is_on_time)
            .groupBy(*self._columns, *by)
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def _pieces(self) -> DataFrame:
        slot, slot_width = col("_slot"), col("_grid")
        return self._listed.withColumns(
            {
                "_from": greatest("start_ts", time_bucket_start(slot, slot_width)),
                "_to": least(
                    "end_ts", add_micros(time_bucket_start(slot + 1, slot_width), -1)
                ),
            }
        )

    def _join(self, rows: DataFrame, window_slots: DataFrame) -> DataFrame:
        return (
            rows.filter(
                col("ts").between(
                    *(timestamp_micros(lit(bound)) for bound in self._span)
                )
            )
            .withColumn("_grid", explode(lit(self._grids).cast("array<long>")))
            .withColumn("_slot", _grid_slot("ts"))
            .join(window_slots.hint(self._strategy), [*self._keys, "_grid", "_slot"])
        )


def build_distinct_window_join(windows: DataFrame, slot_minutes: int = 1) -> WindowJoin:
    """Build a join over deduplicated windows so each is computed once. Join results back on :data:`WINDOW_COLUMNS`."""
    return WindowJoin(
        windows.select(*WINDOW_COLUMNS).distinct(), slot_minutes=slot_minutes
    )


def merge_windows(
    windows: DataFrame, keys: Sequence[str], measures: Measures, gap: int = 0
) -> DataFrame:
    """Transitively merge windows that have the same non-null keys and are at most ``gap`` microseconds apart.

    Returns the keys, bounds and ``measures`` of each merged window. Windows with the same start are merged first,
    then those starting in the same hour. Merging across hours needs an ordered scan of only one summary row per hour.
    """
    bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    starts_new_group = col("_reach").isNull() | (
        col("start_ts") > add_micros("_reach", gap)
    )
    group_start = when(starts_new_group, col("start_ts"))

    hour_window = Window.partitionBy(*keys, "_hour").orderBy("start_ts")
    merged_by_hour = (
        windows.groupBy(*keys, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"), *partial_aggregates(measures))
        .withColumn("_hour", time_bucket_index("start_ts", HOUR))
        .withColumn(
            "_reach",
            F.max("end_ts").over(
                hour_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_opened", F.max(group_start).over(hour_window))
        .groupBy(*keys, "_hour", "_opened")
        .agg(*bounds, *merge_aggregates(measures))
    )

    preceding_hours = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        merged_by_hour.groupBy(*keys, "_hour")
        .agg(F.max("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .withColumn("_reach", F.max("end_ts").over(preceding_hours))
        .select(
            *keys,
            "_hour",
            "_reach",
            F.max(group_start).over(preceding_hours).alias("_carried_start"),
        )
    )
    return (
        merged_by_hour.join(carryover, [*keys, "_hour"])
        .withColumn("_opened", coalesce(group_start, "_carried_start"))
        .groupBy(*keys, "_opened")
        .agg(*bounds, *merge_aggregates(measures))
        .drop("_opened")
    )


def _grid_slot(ts: str) -> Column:
    return time_bucket_index(ts, col("_grid"))
