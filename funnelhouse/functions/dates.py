"""Dates, calendar buckets and lenient timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    least,
    lit,
    regexp_replace,
    regexp_substr,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    when,
)

from funnelhouse.functions.columns import ColumnLike, as_column
from funnelhouse.functions.text import trimmed

UTC = timezone.utc

# Business dates use a fixed UTC offset, without daylight saving.
LOCAL_TIMEZONE = timezone(timedelta(hours=10))

GRAINS = ("day", "week", "saturday_week", "tier", "month", "quarter", "year")

_ISO_TIME = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"

# Regex replacements that fill in a missing time, seconds or offset in an ISO 8601 string.
_ISO_DEFAULTS = {
    r"^.{10}$": "$0T00:00",
    r"^.{16}(?!:)": "$0:00",
    r"^.{19}[.\d]*$": "$0Z",
}

# Epoch-second bounds for the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def start_of_day(day: date, tz: timezone = UTC) -> Column:
    """Return the timestamp at which `day` starts in `tz`."""
    start = datetime(day.year, day.month, day.day, tzinfo=tz)
    return timestamp_seconds(lit(int(start.timestamp())))


def utc_day(time: ColumnLike) -> Column:
    return _day(time, UTC)


def local_day(time: ColumnLike) -> Column:
    return _day(time, LOCAL_TIMEZONE)


def _day(time: ColumnLike, tz: timezone) -> Column:
    seconds = unix_seconds(time) + int(tz.utcoffset(None).total_seconds())
    return date_from_unix_date(floor(seconds / 86_400))


def is_weekday(day: ColumnLike) -> Column:
    return weekday(day) < 5


def days_elapsed(today: date, day: ColumnLike) -> Column:
    """Return the number of days from `day` to `today`, negative for future dates."""
    return datediff(lit(today), day)


def bucket_start(day: ColumnLike, grain: str) -> Column:
    """Truncate `day` to the start of its bucket. The 'week' grain starts on Monday."""
    day = as_column(day)
    if grain == "day":
        return day
    if grain == "saturday_week":
        return date_sub(day, (weekday(day) + 2) % 7)
    if grain == "tier":
        tier = least(floor((dayofmonth(day) - 1) / 10), lit(2))
        return date_add(trunc(day, "month"), (tier * 10).cast("int"))
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return trunc(day, grain)


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return timestamp_seconds(
        when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def parse_time(text: ColumnLike) -> Column:
    """Parse epoch milliseconds or ISO 8601 (UTC if it has no offset), returning null if invalid."""
    text = trimmed(text)
    millis = text.try_cast("bigint")
    epoch_ts = timestamp_millis(when(millis < (_LAST_SECOND + 1) * 1000, millis))

    # Fill in omitted fields first, as a cast uses the session time zone when there is no offset.
    iso = regexp_substr(text, lit(_ISO_TIME))
    for pattern, replacement in _ISO_DEFAULTS.items():
        iso = regexp_replace(iso, pattern, replacement)
    return when(text.rlike(r"^\d+\z"), epoch_ts).otherwise(iso.try_cast("timestamp"))


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_compact_date(text: ColumnLike) -> Column:
    """Parse a strict yyyyMMdd date, returning null for other formats and invalid dates."""
    text = as_column(text)
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^\d{8}\z"), iso.try_cast("date"))
