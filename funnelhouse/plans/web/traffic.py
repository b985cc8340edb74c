"""Web traffic and search metrics, aggregated across all sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

from funnelhouse.functions.classes import region
from funnelhouse.functions.columns import ColumnLike, as_column, named
from funnelhouse.functions.numbers import zero_if_null, safe_divide
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike, get_bounding_period, tag_periods
from funnelhouse.operators.ranking import top_k
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.periods import Period
from funnelhouse.vocabulary import NONE

# The site events that count as a step towards becoming a lead.
KEY_EVENTS = (
    "contact_us",
    "generate_lead",
    "book_consultation_page",
    "blogs_to_consultation",
)


def _is_report(name: str) -> Column:
    return col("report") == name


def _is_key_event() -> Column:
    return _is_report("events") & col("event_name").isin(*KEY_EVENTS)


def _is_search_total() -> Column:
    """Match the search report's device breakdown, which has complete totals.

    The report repeats the same traffic in four breakdowns, so only one must be counted.
    """
    return _is_report("search") & (col("dimension_name") == "device")


def _engaged_sessions() -> Column:
    return expr("sessions * (1 - bounce_rate)")


def _weighted_position() -> Column:
    """Weight the search position by impressions, for computing a weighted average."""
    return expr("avg_position * impressions")


def _conditional_columns(condition: Column, **metrics: ColumnLike) -> list[Column]:
    return [
        when(condition, as_column(value)).alias(name) for name, value in metrics.items()
    ]


def _search_metric_columns() -> list[Column]:
    return _conditional_columns(
        _is_search_total(),
        search_clicks="click_count",
        search_impressions="impressions",
        position_weight=_weighted_position(),
    )


def _filter_web_days(wh: Warehouse, period: Period, condition: Column) -> DataFrame:
    return wh.web_days(period).filter(condition)


def web_scorecard(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Return traffic, engagement, key event and search totals for each period that has data."""
    site_metrics = ("sessions", "engaged_sessions", "total_users", "active_users")
    metrics_df = tag_periods(
        wh.web_days(get_bounding_period(periods)), "report_date", periods
    ).select(
        "tag",
        *_conditional_columns(
            _is_report("daily"), **{name: name for name in site_metrics}
        ),
        *_conditional_columns(_is_key_event(), key_events="event_count"),
        *_search_metric_columns(),
    )
    return sum_by_key(["tag"], metrics_df).select(
        "tag",
        *site_metrics,
        safe_divide("engaged_sessions", "sessions").alias("engagement_rate"),
        "key_events",
        "search_clicks",
        "search_impressions",
        safe_divide("position_weight", "search_impressions").alias("avg_position"),
    )


def web_daily_trend(wh: Warehouse, period: Period) -> DataFrame:
    """Return sessions, key events and search metrics for each day in any of the three reports."""
    is_sessions = _is_report("sessions")
    metrics_df = _filter_web_days(
        wh, period, is_sessions | _is_key_event() | _is_search_total()
    ).select(
        "report_date",
        *_conditional_columns(
            is_sessions, sessions="sessions", engaged_sessions=_engaged_sessions()
        ),
        *_conditional_columns(_is_key_event(), key_events="event_count"),
        *_search_metric_columns(),
    )
    output_columns = {
        "engaged_sessions": col("engaged_sessions").cast("decimal(18,4)"),
        "search_position": safe_divide("position_weight", "search_impressions"),
    }
    return (
        sum_by_key(["report_date"], metrics_df)
        .withColumns(output_columns)
        .drop("position_weight")
    )


def traffic_by_region(wh: Warehouse, period: Period) -> DataFrame:
    """Aggregate daily sessions by the region of the visitor's city."""
    sessions_df = _filter_web_days(wh, period, _is_report("sessions"))
    metrics_df = sessions_df.withColumn("city", nullif("city", lit(NONE))).select(
        region("city").alias("region"),
        "report_date",
        "sessions",
        _engaged_sessions().alias("engaged_sessions"),
        "active_users",
        "key_events",
    )
    totals_df = sum_by_key(["region", "report_date"], metrics_df)
    return totals_df.withColumn(
        "engaged_sessions", col("engaged_sessions").cast("decimal(18,4)")
    )


def page_conversion(wh: Warehouse, period: Period) -> DataFrame:
    """Return the conversion rate (form fills per active user) by page, excluding the home page."""
    views_df = _filter_web_days(wh, period, _is_report("pages")).select(
        regexp_replace(lower("page_path"), r"/\z", "").alias("page_path"),
        "page_views",
        "active_users",
    )
    submissions_df = wh.forms.filter(period.has_utc("submitted_at"))
    aggregations = named(
        page_views=zero_if_null(F.sum("page_views")),
        active_users=zero_if_null(F.sum("active_users")),
        form_fills=count("submission_id"),
        form_contacts=count_distinct("contact_id"),
    )
    return (
        stack(
            views_df, submissions_df.select("page_path", "submission_id", "contact_id")
        )
        .filter("page_path NOT IN ('', '/')")
        .groupBy("page_path")
        .agg(*aggregations)
        .withColumn("conv_rate", safe_divide("form_fills", "active_users"))
    )


def top_search_results(wh: Warehouse, period: Period, k: int = 40) -> DataFrame:
    """Return the top `k` search queries and top `k` result pages by clicks."""
    keys = ["dimension_name", "dimension_value"]
    is_query_or_page = _is_report("search") & col("dimension_name").isin(
        "query", "page"
    )
    metrics_df = _filter_web_days(wh, period, is_query_or_page).select(
        *keys,
        "impressions",
        *named(clicks="click_count", position_weight=_weighted_position()),
    )
    order = [desc("clicks"), desc("impressions"), asc("dimension_value")]
    return top_k(sum_by_key(keys, metrics_df), k, order, per=["dimension_name"]).select(
        "dimension_name",
        "rank",
        "dimension_value",
        "clicks",
        "impressions",
        safe_divide("position_weight", "impressions").alias("avg_position"),
    )
