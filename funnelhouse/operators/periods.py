"""Assign rows to reporting periods, which may overlap.

Periods come in two forms. A small mapping, such as the current and prior month, is inlined as
literals in the query plan and needs no join. A `PeriodTable` stores any number of periods as rows.
It is joined through a date-to-periods index, so each row matches only the periods containing its
date and the plan does not grow with the number of periods.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    struct,
    when,
)

from funnelhouse.functions.columns import ColumnLike, as_column, named, sql_literal
from funnelhouse.operators.skew import replicated_join
from funnelhouse.operators.totals import single_row_df
from funnelhouse.periods import CURRENT, PRIOR, Period, Periods, tagged

# Broadcast the index when the periods total at most this many days.
MAX_BROADCAST_DAYS = 500_000

_PERIOD_ARRAY_TYPE = "array<struct<tag string, since date, until date>>"

# Bounding period used when there are no periods. Rows within it still match no period.
_PLACEHOLDER_PERIOD = Period(date(2000, 1, 1), date(2000, 1, 1))


@dataclass(frozen=True)
class PeriodTable:
    """Periods as `rows` (`tag`, `since`, `until`), with their overall `span` and total `days`."""

    rows: DataFrame
    span: Period
    days: int

    @classmethod
    def of(
        cls, spark: SparkSession, periods: PeriodsLike | DataFrame | Iterable[Period]
    ) -> PeriodTable:
        """Convert `periods` to a table. Untagged periods are tagged with their date range."""
        if isinstance(periods, PeriodTable):
            return periods
        if isinstance(periods, DataFrame):
            return cls._from_rows(periods)
        return cls._from_list(
            spark, periods if isinstance(periods, Mapping) else tagged(periods)
        )

    def with_prior(self) -> PeriodTable:
        """Return each period as 'tag/current' and its equal-length prior period as 'tag/prior'."""
        current_df = self.rows.withColumn("tag", expr(f"tag || '/{CURRENT}'"))
        prior_df = self.rows.selectExpr(
            f"tag || '/{PRIOR}'", "since - (datediff(until, since) + 1)", "since - 1"
        )
        return self._from_rows(current_df.union(prior_df))

    def holding(self, rows: DataFrame, day: ColumnLike, name: str) -> DataFrame:
        """Add the column `name`, a possibly empty array of the periods containing `day`."""
        dated_df = rows.withColumn("_day", as_column(day))
        index_df = self._index.toDF("_day", name)
        if self.days <= MAX_BROADCAST_DAYS:
            joined_df = dated_df.join(broadcast(index_df), "_day", "left")
        else:
            joined_df = replicated_join(
                dated_df, index_df, "_day", rows.columns[0], "left"
            )
        return joined_df.withColumn(name, ifnull(name, array())).drop("_day")

    @cached_property
    def _index(self) -> DataFrame:
        days_df = self.rows.withColumn("day", explode(sequence("since", "until")))
        return days_df.groupBy("day").agg(collect_list(struct("tag", "since", "until")))

    @classmethod
    def _from_list(cls, spark: SparkSession, periods: Periods) -> PeriodTable:
        literals = [
            f"({sql_literal(tag)}, '{p.since}', '{p.until}')"
            for tag, p in periods.items()
        ]
        values_df = spark.sql(
            f"VALUES {', '.join(literals or ['(NULL, NULL, NULL)'])}"
        ).dropna()
        periods_df = values_df.selectExpr(
            "string(col1) tag", "date(col2) since", "date(col3) until"
        )
        return cls(
            periods_df,
            get_bounding_period(periods),
            sum(period.days for period in periods.values()),
        )

    @classmethod
    def _from_rows(cls, df: DataFrame) -> PeriodTable:
        tag = (
            "string(tag)"
            if "tag" in df.columns
            else "date(since) || '..' || date(until)"
        )
        periods_df = df.selectExpr(
            f"{tag} tag", "date(since) since", "date(until) until"
        ).distinct()
        invalid_count, total_days, *bounds = periods_df.selectExpr(
            "count(*) - count(DISTINCT IF(since <= until, tag, NULL))",
            "sum(datediff(until, since) + 1)",
            "min(since)",
            "max(until)",
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} periods lack an end or a tag of their own, or end too soon"
            )
        return cls(
            periods_df,
            Period(*bounds) if total_days else _PLACEHOLDER_PERIOD,
            total_days or 0,
        )


PeriodsLike = Periods | PeriodTable


def get_bounding_period(periods: PeriodsLike) -> Period:
    """Return the period from the earliest start date to the latest end date."""
    if isinstance(periods, PeriodTable):
        return periods.span
    return Period.covering(periods.values()) if periods else _PLACEHOLDER_PERIOD


def build_period_rows(spark: SparkSession, periods: PeriodsLike) -> DataFrame:
    """Return one row per period, with the columns `tag`, `since` and `until`."""
    if isinstance(periods, PeriodTable):
        return periods.rows
    return _explode_periods(single_row_df(spark), periods)


def tag_periods(rows: DataFrame, day: ColumnLike, periods: PeriodsLike) -> DataFrame:
    """Emit each row once per period containing its `day`, adding `tag`, `since` and `until`."""
    # Unlike the per-period predicate, the overall date range can be pushed down to the scan.
    rows = rows.filter(get_bounding_period(periods).has_day(day))
    return explode_candidate_periods(rows, periods, [day]).filter(in_own_period(day))


def tag_periods_and_overall(
    rows: DataFrame, day: ColumnLike, periods: PeriodsLike
) -> DataFrame:
    """Like `tag_periods`, but also emit every row once with null `tag`, `since` and `until`.

    This lets a single pass compute both per-period and all-time metrics for a key, without
    repeating the all-time metrics for every period.
    """
    if isinstance(periods, PeriodTable):
        candidates_df = periods.holding(rows, day, "_periods")
    else:
        candidates_df = rows.withColumn("_periods", _periods_to_array(periods))
    exploded_df = candidates_df.select(
        "*", inline(array_append("_periods", lit(None)))
    ).drop("_periods")
    return exploded_df.filter(isnull("tag") | in_own_period(day))


def explode_candidate_periods(
    rows: DataFrame,
    periods: PeriodsLike,
    days: Sequence[ColumnLike],
    *array_columns: str,
) -> DataFrame:
    """Emit each row once per period that contains one of its `days` or is in its `array_columns`.

    Literal periods are all attached to every row, so the caller must still filter them.
    """
    if not isinstance(periods, PeriodTable):
        return _explode_periods(rows, periods)
    temp_columns = [f"_periods_{i}" for i in range(len(days))]
    for day, name in zip(days, temp_columns):
        rows = periods.holding(rows, day, name)
    candidates = concat(
        *temp_columns, *(ifnull(name, array()) for name in array_columns)
    )
    needs_dedup = len(temp_columns) + len(array_columns) > 1
    return rows.select(
        "*", inline(array_distinct(candidates) if needs_dedup else candidates)
    ).drop(*temp_columns)


def max_by_period(
    rows: DataFrame,
    key: str,
    day: Column,
    periods: PeriodsLike,
    value: Column,
    **overall: Column,
) -> DataFrame:
    """For each `key`, compute the maximum of each `overall` column and of `value` per period.

    In the result, `by_tag` maps period tags to their maximum `value`, and `periods` includes at
    least the periods in which the key has a row.
    """
    max_exprs = named(**{name: F.max(column) for name, column in overall.items()})
    if not isinstance(periods, PeriodTable):
        by_tag = build_period_map(
            periods, lambda period: F.max(when(period.has_day(day), value))
        )
        return rows.groupBy(key).agg(
            *max_exprs, *named(by_tag=by_tag, periods=_periods_to_array(periods))
        )

    exploded_df = periods.holding(rows, day, "_period").withColumn(
        "_period", explode_outer("_period")
    )
    period_max_df = exploded_df.groupBy(key, "_period").agg(
        *max_exprs, F.max(value).alias("_value")
    )
    entry = when(isnotnull("_period"), struct("_period.tag", "_value"))
    return period_max_df.groupBy(key).agg(
        *named(**{name: F.max(name) for name in overall}),
        *named(
            by_tag=map_from_entries(collect_list(entry)),
            periods=collect_list("_period"),
        ),
    )


def in_own_period(day: ColumnLike) -> Column:
    """Check whether `day` falls within the row's assigned period, inclusive of both bounds."""
    return as_column(day).between(col("since"), col("until"))


def build_period_map(periods: Periods, value: Callable[[Period], Column]) -> Column:
    """Build a map column from each period's tag to `value(period)`, which may be an aggregate."""
    tags = lit(list(periods)).cast("array<string>")
    return map_from_arrays(tags, array(*map(value, periods.values())))


def build_date_spine(spark: SparkSession, period: Period, name: str) -> DataFrame:
    """Return one row per day of the period, with the date in the column `name`."""
    days = sequence(lit(period.since), lit(period.until))
    return single_row_df(spark).select(explode(days).alias(name))


def _explode_periods(rows: DataFrame, periods: Periods) -> DataFrame:
    return rows.select("*", inline(_periods_to_array(periods)))


def _periods_to_array(periods: Periods) -> Column:
    entries = [
        struct(lit(tag), lit(p.since), lit(p.until)) for tag, p in periods.items()
    ]
    return array(*entries).cast(_PERIOD_ARRAY_TYPE)
