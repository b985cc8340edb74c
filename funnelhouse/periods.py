"""Reporting periods: inclusive date ranges, presets and splitting by time grain."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta, timezone

from pyspark.sql import Column

from funnelhouse.functions.columns import ColumnLike, as_column
from funnelhouse.functions.dates import GRAINS, LOCAL_TIMEZONE, UTC, start_of_day

DAY = timedelta(days=1)
PRESETS = ("month_to_date", "last_30_days", "last_7_days", "custom")
CURRENT, PRIOR = "current", "prior"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `since` to `until`."""

    since: date
    until: date

    def __post_init__(self) -> None:
        if self.until < self.since:
            raise ValueError(
                f"The period ends on {self.until}, before its start {self.since}"
            )

    @classmethod
    def ending(cls, until: date, days: int) -> Period:
        return cls(until - (days - 1) * DAY, until)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        bounds = [day for period in periods for day in (period.since, period.until)]
        return cls(min(bounds), max(bounds))

    @classmethod
    def last(cls, count: int, grain: str, today: date) -> Period:
        """Return the period spanning the last `count` buckets up to `today`, including the current one."""
        since = today + DAY
        for _ in range(count):
            since -= DAY
            while not opens(grain, since):
                since -= DAY
        return cls(since, today)

    @classmethod
    def from_preset(
        cls, preset: str, today: date, custom: Period | None = None
    ) -> Period:
        """Resolve one of `PRESETS`. All presets except 'custom' end on `today`."""
        if preset == "month_to_date":
            return cls(today.replace(day=1), today)
        if preset == "last_30_days":
            return cls.ending(today, 30)
        if preset == "last_7_days":
            return cls.ending(today, 7)
        if preset != "custom":
            raise ValueError(
                f"Unknown period preset {preset!r}; choose from {', '.join(PRESETS)}"
            )
        if custom is None:
            raise ValueError("The 'custom' preset needs a date range")
        return custom

    @property
    def days(self) -> int:
        return (self.until - self.since).days + 1

    @property
    def weekdays(self) -> int:
        """The number of weekdays (Monday to Friday) in the period."""
        return sum((self.since + n * DAY).weekday() < 5 for n in range(self.days))

    def prior(self) -> Period:
        """Return the period of equal length that ends the day before this one starts."""
        return Period.ending(self.since - DAY, self.days)

    def alone(self) -> Periods:
        return {CURRENT: self}

    def with_prior(self) -> Periods:
        return {CURRENT: self, PRIOR: self.prior()}

    def split(self, grain: str) -> list[Period]:
        """Split the period by one of `GRAINS`. Tiers start on the 1st, 11th and 21st."""
        later_days = (self.since + n * DAY for n in range(1, self.days))
        starts = [self.since, *(day for day in later_days if opens(grain, day))]
        ends = [*(start - DAY for start in starts[1:]), self.until]
        return [Period(start, end) for start, end in zip(starts, ends)]

    def is_whole(self, grain: str) -> bool:
        """Return whether the period starts and ends on `grain` boundaries."""
        return opens(grain, self.since) and opens(grain, self.until + DAY)

    def has_day(self, day: ColumnLike) -> Column:
        return as_column(day).between(self.since, self.until)

    def has_utc(self, timestamp: ColumnLike) -> Column:
        """Check whether the UTC date of `timestamp` is in the period."""
        return self._has_time(timestamp, UTC)

    def has_local(self, timestamp: ColumnLike) -> Column:
        """Check whether the local date of `timestamp` is in the period."""
        return self._has_time(timestamp, LOCAL_TIMEZONE)

    def _has_time(self, timestamp: ColumnLike, tz: timezone) -> Column:
        # A range filter on the raw column is pushed down to Parquet; one on a derived date is not.
        timestamp = as_column(timestamp)
        return (timestamp >= start_of_day(self.since, tz)) & (
            timestamp < start_of_day(self.until + DAY, tz)
        )


def opens(grain: str, day: date) -> bool:
    """Return whether `day` is the first day of a `grain` bucket."""
    is_start_by_grain = {
        "day": True,
        "week": day.weekday() == 0,
        "saturday_week": day.weekday() == 5,
        "tier": day.day in (1, 11, 21),
        "month": day.day == 1,
        "quarter": day.day == 1 and day.month % 3 == 1,
        "year": day.day == day.month == 1,
    }
    if grain not in GRAINS:
        raise ValueError(f"Cannot split by {grain!r}; choose from {', '.join(GRAINS)}")
    return is_start_by_grain[grain]


# A small set of periods keyed by tag. Reports evaluate all of them in one pass over the data.
Periods = Mapping[str, Period]


def tagged(periods: Iterable[Period]) -> Periods:
    """Tag each period with its date range."""
    return {f"{period.since}..{period.until}": period for period in periods}
