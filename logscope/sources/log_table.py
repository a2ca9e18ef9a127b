"""The Parquet log table, partitioned by the UTC date of ``ts``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, raise_error

from logscope.functions.logs import filter_by_period
from logscope.functions.times import Period, to_utc, utc_date
from logscope.schemas import LONG, REQUIRED_LOG_COLUMNS, STORED_LOG, TEXT, build_schema
from logscope.sources import files
from logscope.sources.tables import AppendTable, Load, empty_dataframe

# Inclusive (start, end) date ranges.
DayRanges = Sequence[tuple[date, date]]

_ALL_DAYS = ((date.min, date.max),)
_REPLACEMENT = "replaces"


class LogTable(AppendTable):
    """A single-writer log table stored as ``<path>/log_date=<day>/load=<load>``.

    Late-arriving rows are appended to their date partition without overwriting anything. A load's name can mark it
    as replacing a date range in earlier loads, so compacting or dropping partitions is a single atomic commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_LOG)
        self._replaced_deliveries = AppendTable(
            spark, f"{self.path}/_deliveries", build_schema(delivery_id=LONG)
        )

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        return self.read_days(_ALL_DAYS, loads)

    def read_days(
        self, day_ranges: DayRanges, loads: Sequence[Load] | None = None
    ) -> DataFrame:
        """Read the given date ranges. Other partitions are pruned without listing their files."""
        candidates = self._day_folders(
            day_ranges, self.loads() if loads is None else loads
        )
        folders = [folder for folder, is_active in candidates if is_active]
        return (
            self._read(folders) if folders else empty_dataframe(self.spark, self.schema)
        )

    def scan(self, period: Period, service: str | None = None) -> DataFrame:
        """Read the rows in ``period``, optionally filtered by service."""
        start_date = date.min if period.start is None else to_utc(period.start).date()
        end_date = (
            date.max
            if period.end is None
            else (to_utc(period.end) - timedelta.resolution).date()
        )
        df = filter_by_period(self.read_days([(start_date, end_date)]), period)
        return df if service is None else df.filter(col("service") == service)

    def additions(self, loads: Sequence[Load] | None = None) -> list[Load]:
        """Filter ``loads`` (all by default) to those that appended new rows rather than replacing partitions."""
        return [
            load
            for load in (self.loads() if loads is None else loads)
            if not _is_replacement(load)
        ]

    def deliveries(self) -> DataFrame:
        """Return the ``delivery_id`` of every row ever stored, including rows since compacted or dropped."""
        return self.read().select("delivery_id").union(self._replaced_deliveries.read())

    def changed_days(self) -> list[tuple[date, date]]:
        """Return the fewest date ranges covering exactly the partitions appended to since their last replacement."""
        loads = self.loads()
        appended_folders = {f"load={load.tag}" for load in self.additions(loads)}
        changed_by_day: dict[date, bool] = {}
        for folder in (
            folder
            for folder, is_active in self._day_folders(_ALL_DAYS, loads)
            if is_active
        ):
            *_, partition, name = folder.split("/")
            day = date.fromisoformat(partition.removeprefix("log_date="))
            changed_by_day[day] = (
                changed_by_day.get(day, False) or name in appended_folders
            )
        changed_runs = (
            list(days)
            for is_changed, days in groupby(changed_by_day, changed_by_day.get)
            if is_changed
        )
        return [(days[0], days[-1]) for days in changed_runs]

    def has_replaced(self, start_date: date, end_date: date, max_seq: int) -> bool:
        """Return whether a :meth:`replace_days` call with these arguments has been committed."""
        return any(
            load.name == _replacement_load_name(start_date, end_date, max_seq)
            for load in self.loads()
        )

    def replace_days(
        self,
        start_date: date,
        end_date: date,
        max_seq: int,
        df: DataFrame | None = None,
    ) -> Load:
        """Replace a date range in loads up to sequence ``max_seq`` with ``df``, or drop it if ``df`` is None.

        Rows from later loads in the same range are preserved. The replaced rows' delivery IDs are recorded first.
        """
        name = _replacement_load_name(start_date, end_date, max_seq)
        old_df = self.read_days(
            [(start_date, end_date)],
            [load for load in self.loads() if load.sequence <= max_seq],
        )
        self._replaced_deliveries.append(old_df.filter(isnotnull("delivery_id")), name)
        return self.append(
            empty_dataframe(self.spark, self.schema) if df is None else df, name
        )

    def obsolete_folders(self) -> list[str]:
        """List folders that are no longer read: replaced partitions and orphaned output of interrupted writes."""
        return [
            folder
            for folder, is_active in self._day_folders(_ALL_DAYS, self.loads())
            if not is_active
        ]

    def _day_folders(
        self, day_ranges: DayRanges, loads: Sequence[Load]
    ) -> Iterator[tuple[str, bool]]:
        """Yield ``(folder, is_active)`` for each data folder in the ranges. ISO dates are compared as strings."""
        seq_by_folder = {f"load={load.tag}": load.sequence for load in loads}
        replacements = [
            load.name.split(".")[1:] for load in loads if _is_replacement(load)
        ]
        for partition in files.list_names(self.spark, self.path):
            column, _, day = partition.partition("=")
            if column != "log_date" or not any(
                str(start) <= day <= str(end) for start, end in day_ranges
            ):
                continue
            max_replaced_seq = max(
                (int(seq) for start, end, seq in replacements if start <= day <= end),
                default=0,
            )
            for name in files.list_names(self.spark, f"{self.path}/{partition}"):
                yield f"{self.path}/{partition}/{name}", seq_by_folder.get(
                    name, 0
                ) > max_replaced_seq

    def _write(self, df: DataFrame, load: Load) -> None:
        missing_columns = [
            name for name in REQUIRED_LOG_COLUMNS if name not in df.columns
        ]
        if missing_columns:
            raise ValueError(f"Log rows need the columns {', '.join(missing_columns)}")
        not_null_checks = {
            name: coalesce(name, raise_error(lit(f"A log row has no {name}")))
            for name in REQUIRED_LOG_COLUMNS
        }
        validated_df = df.to(self.schema).withColumns(not_null_checks)
        output_df = validated_df.withColumns(
            {"log_date": utc_date("ts"), "load": lit(load.tag)}
        )
        output_df.write.partitionBy("log_date", "load").mode("append").parquet(
            self.path
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(build_schema(self.schema, load=TEXT)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).drop("load")


# A log source: either a DataFrame or a table to read on demand.
Logs = DataFrame | LogTable


def _replacement_load_name(start_date: date, end_date: date, max_seq: int) -> str:
    return f"{_REPLACEMENT}.{start_date}.{end_date}.{max_seq}"


def _is_replacement(load: Load) -> bool:
    return load.name.startswith(f"{_REPLACEMENT}.")
