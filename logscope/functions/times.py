"""UTC time arithmetic on integer microseconds, independent of the calendar and the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    length,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EARLIEST_TIME = datetime.min.replace(tzinfo=UTC)
LATEST_TIME = datetime.max.replace(tzinfo=UTC)

# Timestamp format for incident ids and incident events: ISO 8601 with seven fractional digits.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSS'Z'"

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\z"


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the epoch."""
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def time_bucket_index(ts: Column | str, width: Column | int) -> Column:
    """Return the index of the bucket containing ``ts``, counting buckets of ``width`` microseconds from the epoch."""
    return floor_div(unix_micros(ts), width)


def time_bucket_start(bucket_index: Column, width: Column | int) -> Column:
    """Return the start timestamp of a bucket. This is the inverse of :func:`time_bucket_index`."""
    return timestamp_micros(bucket_index * width)


def floor_time(ts: Column | str, width: int) -> Column:
    """Round ``ts`` down to a multiple of ``width`` microseconds, such as a UTC minute, hour or day."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return truncating_div(micros_between(start, end), SECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def format_utc(ts: Column | str, pattern: str = EVENT_TIME_FORMAT) -> Column:
    """Format ``ts`` as a string in UTC."""
    ts_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return date_format(ts_ntz, pattern)


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[Thh:mm[:ss[.fraction]][Z|+hh:mm|-hh:mm]]`` as a timestamp, or return null for other text.

    The zone defaults to UTC, fractions are truncated to microseconds, and the result must be in the years 1 to 9999.
    """
    with_time = when(length(text) == 10, concat(text, lit("T00:00"))).otherwise(text)
    with_seconds = regexp_replace(with_time, r"^(.{16})(?!:)", "$1:00")
    with_zone = regexp_replace(with_seconds, r"^(.{19}[.\d]*)\z", "$1Z")
    ts = with_zone.try_cast("timestamp")
    return when(
        text.rlike(_ISO_TIME)
        & ts.between(timestamp_literal(EARLIEST_TIME), timestamp_literal(LATEST_TIME)),
        ts,
    )


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``start <= t < end``. An omitted bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def contains(self, ts: Column) -> Column:
        after_start = (
            lit(True) if self.start is None else ts >= timestamp_literal(self.start)
        )
        before_end = lit(True) if self.end is None else ts < timestamp_literal(self.end)
        return after_start & before_end

    def extended_back(self, lookback: timedelta) -> Period:
        """Return a copy of this period with its start moved back by ``lookback``."""
        return Period(None if self.start is None else self.start - lookback, self.end)


ALL_TIME = Period()


def within_any(ts: Column, periods: Sequence[Period]) -> Column:
    """True if ``ts`` is in any of the periods. Builds a balanced OR tree that supports Parquet predicate pushdown."""
    if len(periods) <= 1:
        return periods[0].contains(ts) if periods else lit(False)
    mid = len(periods) // 2
    return within_any(ts, periods[:mid]) | within_any(ts, periods[mid:])
