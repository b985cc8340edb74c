"""Predefined web queries over the feeds in `data_dir`, for the default report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import REPORT_MONTH
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.web import traffic


def web_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, engagement, key event and search totals for the current and prior periods."""
    return traffic.web_scorecard(open_feeds(spark, data_dir), REPORT_MONTH.with_prior())


def web_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of sessions, key events and search metrics."""
    return traffic.web_daily_trend(open_feeds(spark, data_dir), REPORT_MONTH)


def traffic_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions and engaged sessions by visitor region."""
    return traffic.traffic_by_region(open_feeds(spark, data_dir), REPORT_MONTH)


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare form submissions to visitors for each page of the site."""
    return traffic.page_conversion(open_feeds(spark, data_dir), REPORT_MONTH)


def top_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 search terms and top 40 result pages by clicks."""
    return traffic.top_search_results(open_feeds(spark, data_dir), REPORT_MONTH)
