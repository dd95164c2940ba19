"""Helpers for timestamps, wall-clock times and dates. All results are independent of the session time zone."""

import os
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_unix_timestamp,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from roomair.functions.columns import ColumnLike, as_column
from roomair.settings import LOCAL_TIME_ZONE, NOW_ENV_VAR

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_SECOND_PRECISION_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_DAY_MONTH_YEAR = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def as_aware(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal. None means the query execution time, unless overridden via ``NOW_ENV_VAR``."""
    if dt is None and (now_override := os.environ.get(NOW_ENV_VAR)):
        dt = datetime.fromisoformat(now_override)
    return current_timestamp() if dt is None else lit(as_aware(dt))


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    if dt.tzinfo:
        raise ValueError(f"{dt} is an instant; a wall-clock time has no offset")
    return lit(dt.isoformat()).cast("timestamp_ntz")


def hours_between(start: datetime, end: datetime) -> range:
    """Return the hourly ``time_bucket_index`` values in ``[start, end)``. Both bounds must be hour-aligned."""
    bounds = [as_aware(bound).timestamp() / HOUR for bound in (start, end)]
    if not all(bound.is_integer() for bound in bounds) or bounds[0] > bounds[1]:
        raise ValueError(f"{start} to {end} is not a range of whole hours")
    return range(*map(int, bounds))


def date_range_bounds(
    first: date, last: date, zone: str = LOCAL_TIME_ZONE
) -> tuple[datetime, datetime]:
    """Return the UTC bounds ``[start, end)`` covering the dates ``first`` through ``last`` in ``zone``."""
    midnights = (
        datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
        for day in (first, last + timedelta(1))
    )
    start, end = (midnight.astimezone(UTC) for midnight in midnights)
    return start, end


def hour_start(epoch_hour: int) -> datetime:
    """Convert hours since the Unix epoch to a UTC datetime."""
    return datetime.fromtimestamp(epoch_hour * HOUR, UTC)


def add_seconds(time: ColumnLike, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def time_bucket_index(time: ColumnLike, bucket_seconds: int | Column) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def time_bucket_start(time: ColumnLike, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    return timestamp_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def in_range(time: ColumnLike, start: datetime | None, end: datetime | None) -> Column:
    """Check whether the timestamp is in ``[start, end)``. Supports predicate pushdown. None means unbounded."""
    time = as_column(time)
    start_condition = time >= timestamp_literal(start) if start else time.isNotNull()
    return start_condition & (time < timestamp_literal(end)) if end else start_condition


def in_hours(time: ColumnLike, epoch_hours: range) -> Column:
    """Check whether the timestamp is in a range of hours since the Unix epoch."""
    return in_range(time, hour_start(epoch_hours.start), hour_start(epoch_hours.stop))


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def local_date(time: ColumnLike, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return utc_date(from_utc_timestamp(time, zone))


def local_time(time: ColumnLike, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``. Never use it as a key: values repeat when DST ends."""
    local_micros = unix_micros(from_utc_timestamp(time, zone))
    return timestamp_add(
        "MICROSECOND", local_micros, timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def utc_text(time: ColumnLike) -> Column:
    """Format a timestamp as ISO 8601 UTC, truncated to seconds, such as ``2021-10-31T01:30:00Z``."""
    truncated = substring(
        local_time(time, "UTC").cast("string"), 1, _SECOND_PRECISION_LENGTH
    )
    return concat(translate(truncated, " ", "T"), lit("Z"))


def local_midnight(day: ColumnLike, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Return the timestamp of the start of ``day`` in ``zone``."""
    return to_utc_timestamp(timestamp_seconds(unix_date(day).cast("long") * DAY), zone)


def hour_label(time: ColumnLike) -> Column:
    """Return the UTC hour of a timestamp as a yyyyMMddHH integer, which sorts chronologically and is path-safe."""
    day = utc_date(time)
    date_digits = year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
    return date_digits * 100 + pmod(time_bucket_index(time, HOUR), lit(24))


def parse_instant(text: ColumnLike, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Parse an ISO 8601 timestamp, returning null if the text is not a valid date and time.

    The format is ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, up to six fractional digits, and ``Z`` or an
    offset such as ``+01:00``. Text without an offset is treated as wall-clock time in ``zone``; times that
    are nonexistent or ambiguous because of DST resolve to standard time.
    """
    text = as_column(text)
    # Apply the offset arithmetically, which is faster than a time zone lookup in the cast.
    wall_seconds = to_unix_timestamp(
        text.substr(1, _SECOND_PRECISION_LENGTH).try_cast("timestamp_ntz")
    )
    sign = text.substr(-6, 1)
    offset = (
        text.substr(-5, 2).try_cast("int") * HOUR
        + text.substr(-2, 2).try_cast("int") * MINUTE
    )
    epoch_seconds = (
        when(text.endswith("+00:00") | text.endswith("Z"), wall_seconds)
        .when(sign == "+", wall_seconds - offset)
        .when(sign == "-", wall_seconds + offset)
        .otherwise(_resolve_prefer_standard_time(wall_seconds, zone))
    )
    fraction_micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0").cast("int")
    epoch_micros = epoch_seconds * MICROS + when(
        text.contains("."), fraction_micros
    ).otherwise(0)
    return when(text.rlike(_ISO_TIME), timestamp_micros(epoch_micros))


def _resolve_prefer_standard_time(wall_seconds: Column, zone: str) -> Column:
    def resolve_with_shift(shift: int) -> Column:
        return (
            unix_seconds(
                to_utc_timestamp(timestamp_seconds(wall_seconds + shift), zone)
            )
            - shift
        )

    # Spark resolves an ambiguous time to DST. One hour later, only standard time applies.
    return greatest(resolve_with_shift(0), resolve_with_shift(HOUR))


def parse_day_first(text: ColumnLike) -> Column:
    """Parse a day/month/year date such as ``6/4/2021``, returning null if it is invalid."""
    text = as_column(text)
    year_first = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1")
    return when(text.rlike(_DAY_MONTH_YEAR), year_first.try_cast("date"))
