"""Load scopes that determine which landed rows a load processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import start_of_day, utc_day
from funnelhouse.model import web
from funnelhouse.operators.latest import get_current_records
from funnelhouse.periods import Period
from funnelhouse.sources import feeds

# Lookback in days for incremental runs, to pick up pulls that arrived after the last run.
OVERLAP_DAYS = 2


class Batch(NamedTuple):
    """The raw rows to load, and the watermark to store with them for the next run."""

    rows: DataFrame
    mark: tuple[int, ...]


class LoadScope:
    """Default scope: upsert all landed rows into the existing tables."""

    replaces_tables = False

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def batch(self, feed: str, raw_df: DataFrame, watermark: tuple[int, ...]) -> Batch:
        """Return the next batch for a table, given the `watermark` from its last load."""
        return Batch(self.select(feed, raw_df), watermark)


@dataclass(frozen=True)
class CatchUpScope(LoadScope):
    """Load all rows landed since each table's last load, however long ago it ran.

    A table's watermark holds the highest sequence number loaded, the first day of the overlap
    window for the last pull, and the number of rows pulled since that day. Rows with a higher
    sequence number are new. If the window has also gained other rows, they arrived out of order
    and the whole window is reloaded.
    If `before` is set, rows pulled on or after that UTC day are deferred to a later run.
    """

    before: date | None = None

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        if self.before is None or feed == feeds.CATALOG:
            return raw_df
        return raw_df.filter(col("pulled_at") < start_of_day(self.before))

    def batch(self, feed: str, raw_df: DataFrame, watermark: tuple[int, ...]) -> Batch:
        df = self.select(feed, raw_df)
        if feed == feeds.CATALOG:
            checksum = abs(
                df.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first()[0] or 0
            )
            return Batch(df.limit(0) if watermark == (checksum,) else df, (checksum,))

        last_seq, overlap_start, overlap_count = watermark or (0, 1, 0)
        is_new = col("seq") > last_seq if watermark else lit(True)
        df = df.filter(
            is_new | (col("pulled_at") >= start_of_day(date.fromordinal(overlap_start)))
        )
        daily_stats = (
            df.groupBy(utc_day("pulled_at").alias("day"))
            .agg(*named(seq=F.max("seq"), rows=F.count("*"), older=count_if(~is_new)))
            .collect()
        )
        if sum(row.older for row in daily_stats) == overlap_count:
            df = df.filter(is_new)

        counts_by_day = {
            row.day.toordinal(): row.rows for row in daily_stats if row.day
        }
        overlap_start = max(overlap_start, max(counts_by_day, default=0) - OVERLAP_DAYS)
        overlap_count = sum(
            count for day, count in counts_by_day.items() if day >= overlap_start
        )
        last_seq = max([last_seq, *(row.seq or 0 for row in daily_stats)])
        return Batch(df, (last_seq, overlap_start, overlap_count))


@dataclass(frozen=True)
class FullRefreshScope(CatchUpScope):
    """Rebuild the tables from all rows, or from those pulled `before` a UTC day."""

    replaces_tables = True

    def batch(self, feed: str, raw_df: DataFrame, watermark: tuple[int, ...]) -> Batch:
        return super().batch(feed, raw_df, ())


@dataclass(frozen=True)
class IncrementalScope(LoadScope):
    """Load rows pulled on or after `today` minus `overlap_days`."""

    today: date
    overlap_days: int = OVERLAP_DAYS

    @property
    def since(self) -> date:
        return self.today - timedelta(days=self.overlap_days)

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        if feed == feeds.CATALOG:
            return raw_df
        return raw_df.filter(col("pulled_at") >= start_of_day(self.since))


@dataclass(frozen=True)
class DateRangeScope(LoadScope):
    """Load records whose event date is in a period. Feeds without one are loaded in full."""

    period: Period

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        if feed == feeds.AD_INSIGHTS:
            return raw_df.filter(self.period.has_day("date_start"))
        if feed == feeds.WEB_REPORTS:
            return raw_df.filter(self.period.has_day(web.report_date()))
        in_range = self._record_test(feed)
        if in_range is None:
            return raw_df
        # A record's date can change, so apply the filter to its latest version.
        current_df = get_current_records(
            raw_df.withColumn("id", feeds.record_id(feed)), "id"
        )
        return current_df.filter(in_range)

    def _record_test(self, feed: str) -> Column | None:
        period = self.period
        match feed:
            case feeds.CONTACTS:
                return period.has_utc("date_added")
            case feeds.OPPORTUNITIES:
                return period.has_utc("created_at") | period.has_utc("updated_at")
            case feeds.APPOINTMENTS:
                return period.has_local("start_time")
            case feeds.SUBMISSIONS | feeds.PAYMENTS:
                return period.has_utc("created_at")
            case feeds.AD_LEADS:
                return period.has_utc("created_time")
        return None


@dataclass(frozen=True)
class LookbackScope(LoadScope):
    """Accept restated daily metrics only within a lookback window from their pull date.

    Set a limit to None to disable it, as required for a full backfill.
    """

    ad_days: int | None = 30
    search_days: int | None = 14
    web_days: int | None = 2

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        if feed == feeds.AD_INSIGHTS:
            return raw_df.filter(
                (col("grain") != "day")
                | _is_within_lookback(col("date_start"), self.ad_days)
            )
        if feed == feeds.WEB_REPORTS:
            report_date = web.report_date()
            is_search = col("report") == "search"
            in_window = when(
                is_search, _is_within_lookback(report_date, self.search_days)
            )
            return raw_df.filter(
                in_window.otherwise(_is_within_lookback(report_date, self.web_days))
            )
        return raw_df


NO_LOOKBACK = LookbackScope(ad_days=None, search_days=None, web_days=None)


def _is_within_lookback(report_date: Column, days: int | None) -> Column:
    return (
        lit(True)
        if days is None
        else datediff(utc_day("pulled_at"), report_date) <= days
    )


@dataclass(frozen=True)
class PagedFeedScope(LoadScope):
    """Filter the landed files to a single paginated feed."""

    name: str

    def select(self, feed: str, raw_df: DataFrame) -> DataFrame:
        return (
            raw_df.filter(col("feed") == self.name)
            if feed == feeds.LANDED_FILES
            else raw_df
        )
