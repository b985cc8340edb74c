"""Forecasts of leads, bookings and ad spend."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, floor, get, lit, when

from funnelhouse.functions.columns import case_when, named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.numbers import zero_if_null
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.forecast import fill_gaps, forecast, forecast_series
from funnelhouse.operators.totals import sum_by_key, explode_with_total, stack
from funnelhouse.periods import Period
from funnelhouse.plans.reviews.periodic import period_figures

# Number of completed periods to train on for each planning grain.
PLANNING_HISTORY = {"day": 29, "week": 11}

_FORECAST_COLUMNS = ("forecast", "lower_bound", "upper_bound")


def forecast_daily_metrics(
    wh: Warehouse,
    period: Period,
    horizon: int = 14,
    weekly_pattern: bool = True,
    bends: int = 0,
) -> DataFrame:
    """Forecast daily leads and bookings per source class after `period`, with `actual` values.

    Each series is fitted on `period` only, using a trend with up to `bends` changepoints and, if
    `weekly_pattern` is set, weekly seasonality. Seasonality requires at least two weeks of data.
    """
    season_length = _season_length(period) if weekly_pattern else 1
    keys = ["segment", "metric"]
    last_step = period.days - 1
    in_training = col("step").between(0, last_step)

    # Pad the first and last day with zeros so every series spans the full training period.
    boundary_rows = [
        f"(int({step}) AS step, 0L AS leads, 0L AS bookings)" for step in (0, last_step)
    ]
    daily = _aggregate_daily_counts(wh, period.since).selectExpr(
        "segment", f"inline(array((step, leads, bookings), {', '.join(boundary_rows)}))"
    )
    series = sum_by_key(["segment", "step"], daily).unpivot(
        ["segment", "step"], ["leads", "bookings"], "metric", "value"
    )
    predictions = forecast(
        fill_gaps(series.filter(in_training), keys), keys, horizon, season_length, bends
    )
    return predictions.join(series, [*keys, "step"], "left").select(
        *keys,
        *named(
            forecast_date=date_add(lit(period.since), "step"),
            actual=zero_if_null("value"),
        ),
        *_FORECAST_COLUMNS,
    )


def _season_length(period: Period) -> int:
    if period.days < 14:
        raise ValueError(
            f"A weekly pattern takes 14 days to learn; the period has {period.days}"
        )
    return 7


def _aggregate_daily_counts(wh: Warehouse, start_date: date) -> DataFrame:
    """Count `leads` and `bookings` per `segment` and `step` (local days since `start_date`)."""
    step = datediff(local_day("date_added"), lit(start_date)).alias("step")
    bookings = wh.valid_appointments.groupBy("contact_id", step).agg(
        F.count("*").alias("bookings")
    )
    combined = stack(
        wh.contacts.select("source_class", step, lit(True).alias("leads")),
        bookings.join(wh.contacts, "contact_id").select(
            "source_class", "step", "bookings"
        ),
    )
    segments = combined.withColumn(
        "segment", explode_with_total("source_class", "all")
    ).drop("source_class")
    return sum_by_key(["segment", "step"], segments)


def forecast_campaign_weekly(wh: Warehouse, today: date, horizon: int = 3) -> DataFrame:
    """Forecast weekly spend and leads with a linear trend per campaign.

    The current week is excluded because a partial week would look like a decline.
    """
    current_week_start = today - timedelta(days=today.weekday())
    ad_daily = wh.ad_daily.filter(
        (col("report_date") < current_week_start) & (col("campaign_id") != "")
    )
    step = (
        floor(datediff("report_date", lit(current_week_start)) / 7)
        .cast("int")
        .alias("step")
    )
    weekly = ad_daily.groupBy("campaign_id", step).agg(
        *named(
            spend=F.sum("spend").cast("double"),
            leads=F.sum("total_leads").cast("double"),
        )
    )
    keys = ["campaign_id", "metric"]
    series = weekly.unpivot(
        ["campaign_id", "step"], ["spend", "leads"], "metric", "value"
    )
    week_start = date_add(lit(current_week_start), col("step") * 7)
    return forecast(fill_gaps(series, keys), keys, horizon).select(
        *keys, week_start.alias("week_start"), "points", *_FORECAST_COLUMNS
    )


def forecast_period_figures(
    wh: Warehouse,
    period: Period,
    exchange_rate: Decimal,
    grain: str = "month",
    horizon: int = 3,
) -> DataFrame:
    """Forecast each `period_figures` metric from the complete `grain` buckets in the period."""
    buckets = [bucket for bucket in period.split(grain) if bucket.is_whole(grain)]
    if not buckets:
        raise ValueError(f"The period holds no whole {grain} to learn from")
    metrics = period_figures(
        wh, {str(i): bucket for i, bucket in enumerate(buckets)}, exchange_rate
    )
    series = metrics.drop("since", "until").unpivot("tag", None, "metric", "value")
    predictions = forecast(
        series.selectExpr("metric", "int(tag) AS step", "double(value) AS value"),
        ["metric"],
        horizon,
        season=_season_length(period) if grain == "day" else 1,
    )
    period_start = _step_start_date(Period.covering(buckets), grain, horizon)
    return predictions.select(
        "metric", period_start.alias("period_start"), "points", *_FORECAST_COLUMNS
    )


def planning_projection(
    wh: Warehouse,
    today: date,
    exchange_rate: Decimal,
    history: Mapping[str, int] = PLANNING_HISTORY,
    horizon: int = 3,
) -> DataFrame:
    """Return recent `period_figures` metrics and their forecast from a piecewise linear trend.

    `history` maps each grain to the number of periods completed before `today` to train on. Each
    period has its own cohort. Periods without leads are treated as outages and excluded. The daily
    grain also includes day-of-week seasonality.
    """
    if not history or min(history.values()) < 1:
        raise ValueError(
            "The history needs a grain, and at least one past period of each"
        )
    training_periods = {
        grain: Period.last(count + 1, grain, today).split(grain)[:-1]
        for grain, count in history.items()
    }
    periods = {
        f"{grain}/{i}": period
        for grain in training_periods
        for i, period in enumerate(training_periods[grain])
    }
    metrics = (
        period_figures(wh, periods, exchange_rate)
        .filter("leads > 0")
        .drop("since", "until")
    )
    series = metrics.unpivot("tag", None, "metric", "value").selectExpr(
        "split_part(tag, '/', 1) AS grain",
        "metric",
        "int(split_part(tag, '/', 2)) step",
        "value",
    )
    season_length = when(col("grain") == "day", 7).otherwise(1)
    start_date_cases = [
        (
            col("grain") == grain,
            _step_start_date(Period.covering(buckets), grain, horizon),
        )
        for grain, buckets in training_periods.items()
    ]
    return forecast_series(series, ["grain", "metric"], horizon, season_length).select(
        "grain",
        "metric",
        case_when(start_date_cases).alias("period_start"),
        "actual",
        "trend",
        "predicted",
        "lower_bound",
        "upper_bound",
    )


def _step_start_date(history: Period, grain: str, horizon: int) -> Column:
    """Return the start date of bucket `step`, where step 0 is the first bucket of `history`."""
    buckets = history.split(grain)
    future_buckets = Period(
        buckets[-1].since, history.until + timedelta(days=366 * horizon)
    ).split(grain)
    return get(
        lit([bucket.since for bucket in buckets + future_buckets[1 : horizon + 1]]),
        "step",
    )
