"""Predefined review and forecast queries over the feeds in `data_dir`."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import (
    CLOSED_MONTHS,
    EXCHANGE_RATE,
    FORECAST_TRAINING_PERIOD,
    PREVIOUS_MONTH,
    REPORT_MONTH,
    REVIEW_WEEKS,
    TODAY,
)
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.periods import Period, tagged
from funnelhouse.plans.reviews import cards, forecasts, periodic


def executive_cards_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal-based KPI cards per region for the report month and the prior period."""
    wh = open_feeds(spark, data_dir)
    return cards.executive_cards_by_region(wh, REPORT_MONTH.with_prior(), TODAY)


def performance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst consultants and the cheapest campaign for the report month."""
    return cards.performance_extremes(
        open_feeds(spark, data_dir), REPORT_MONTH, EXCHANGE_RATE
    )


def weekly_business_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly paid, organic and consultant metrics."""
    return periodic.business_review(
        open_feeds(spark, data_dir), REVIEW_WEEKS, EXCHANGE_RATE
    )


def management_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent paid and organic metrics by day, Saturday week, month, quarter and year."""
    return periodic.management_period_report(
        open_feeds(spark, data_dir), TODAY, EXCHANGE_RATE
    )


def weekly_consultant_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments per consultant for each week of the business review."""
    return periodic.consultant_enrolments(open_feeds(spark, data_dir), REVIEW_WEEKS)


def period_lead_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, bookings and shows for each ten-day tier of the last two closed months."""
    tiers = Period(PREVIOUS_MONTH.since, REPORT_MONTH.until).split("tier")
    return periodic.period_lead_metrics(open_feeds(spark, data_dir), tiers)


def trailing_lead_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trailing seven-day leads, bookings and shows for each day of the closed months."""
    return periodic.trailing_lead_metrics(open_feeds(spark, data_dir), CLOSED_MONTHS)


def booking_trend_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report month's bookings and shows, with the prior period aligned to it."""
    return periodic.booking_trend_overlay(open_feeds(spark, data_dir), REPORT_MONTH)


def goal_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrolments to the growth target for each closed month since the first extract."""
    return periodic.goal_tracking(
        open_feeds(spark, data_dir), CLOSED_MONTHS, EXCHANGE_RATE
    )


def monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads, bookings, enrolments and spend per closed month, with one cohort per month."""
    months = tagged(CLOSED_MONTHS.split("month"))
    return periodic.period_figures(
        open_feeds(spark, data_dir), months, EXCHANGE_RATE
    ).drop("tag")


def forecast_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the monthly metrics for the three months after the last closed month."""
    wh = open_feeds(spark, data_dir)
    return forecasts.forecast_period_figures(wh, CLOSED_MONTHS, EXCHANGE_RATE)


def forecast_daily_metrics(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Forecast `horizon` days starting two weeks before today, alongside the actuals."""
    return forecasts.forecast_daily_metrics(
        open_feeds(spark, data_dir), FORECAST_TRAINING_PERIOD, horizon
    )


def forecast_campaign_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each campaign's spend and leads for the three weeks after its last observed week."""
    return forecasts.forecast_campaign_weekly(open_feeds(spark, data_dir), TODAY)


def planning_projection(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    history: Mapping[str, int] = forecasts.PLANNING_HISTORY,
    horizon: int = 3,
) -> DataFrame:
    """Project the eight planning metrics from recent days and weeks, allowing a nonlinear trend.

    `history` maps each grain to its number of lookback periods.
    """
    wh = open_feeds(spark, data_dir)
    return forecasts.planning_projection(wh, today, EXCHANGE_RATE, history, horizon)
