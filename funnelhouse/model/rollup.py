"""Daily metrics by UTC date, with missing dates filled in.

Each record maps to a weighted contribution to its date. Contributions are additive, so the same
definitions serve full rebuilds (weight 1) and incremental updates (-1 for superseded versions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, ifnull, lead, sequence, when

from funnelhouse.functions.classes import PAID_CLASS, funnel_step
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import utc_day
from funnelhouse.functions.numbers import to_money, zero_if_null, safe_divide
from funnelhouse.operators.periods import build_date_spine
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period


def contact_figures(contacts: DataFrame, weight: Column) -> DataFrame:
    """Count each contact as a lead on the date it was added."""
    is_paid = col("source_class") == PAID_CLASS
    return contacts.select(
        *named(
            kpi_date=utc_day("date_added"),
            total_leads=weight,
            paid_leads=when(is_paid, weight),
            organic_leads=when(~is_paid, weight),
        )
    )


def appointment_figures(appointments: DataFrame, weight: Column) -> DataFrame:
    """Count each appointment, even an invalid one, as a booking on its start date."""
    outcome = col("outcome")
    return appointments.select(
        *named(
            kpi_date=utc_day("start_time"),
            bookings=weight,
            shows=when(outcome == "show", weight),
            no_shows=when(outcome == "noshow", weight),
        )
    )


def opportunity_figures(opportunities: DataFrame, weight: Column) -> DataFrame:
    """Attribute each deal's metrics, including wins, to its creation date."""
    is_won = col("status") == "won"
    weighted_value = col("monetary_value") * weight
    return opportunities.select(
        *named(
            kpi_date=utc_day("created_at"),
            new_opportunities=weight,
            value_added=weighted_value,
            won_opportunities=when(is_won, weight),
            won_value=when(is_won, weighted_value),
        )
    )


def build_kpi_contributions(
    weight: Column,
    contacts: DataFrame,
    appointments: DataFrame,
    deals: DataFrame,
    ad_daily: DataFrame,
    web_reports: DataFrame,
) -> list[DataFrame]:
    """Return the KPI contributions for leads, bookings, deals, milestones, ad spend and traffic."""
    step = funnel_step("stage_name")
    milestones = deals.select(
        *named(
            kpi_date=utc_day("updated_at"),
            initials_requested=when(step == "initial_requested", weight),
            paid_count=when(step == "paid", weight),
            coe_voe=when(step == "coe_voe", weight),
        )
    )
    is_sessions_report = col("report") == "sessions"
    is_search_report = expr("report = 'search' AND dimension_name = 'device'")
    traffic = web_reports.filter(is_sessions_report | is_search_report).select(
        *named(
            kpi_date="report_date",
            web_sessions=when(is_sessions_report, col("sessions") * weight),
            web_active_users=when(is_sessions_report, col("active_users") * weight),
            search_clicks=when(is_search_report, col("click_count") * weight),
            search_impressions=when(is_search_report, col("impressions") * weight),
        )
    )
    return [
        contact_figures(contacts, weight),
        appointment_figures(appointments, weight),
        opportunity_figures(deals, weight),
        milestones,
        ad_daily.select(*named(kpi_date="report_date", ad_spend=col("spend") * weight)),
        traffic,
    ]


def sum_by_day(period: Period | None, *contributions: DataFrame) -> DataFrame:
    """Sum contributions for every `kpi_date` in `period`, or in the data's date range if None."""
    if period:
        date_spine = build_date_spine(contributions[0].sparkSession, period, "kpi_date")
        return sum_by_key(["kpi_date"], date_spine, *contributions).filter(
            period.has_day("kpi_date")
        )
    totals = sum_by_key(["kpi_date"], *contributions).dropna(subset="kpi_date")
    range_end = ifnull(
        lead("kpi_date").over(Window.orderBy("kpi_date")) - 1, "kpi_date"
    )
    date_ranges = totals.withColumn("days", sequence("kpi_date", range_end))
    is_original_date = col("day") == col("kpi_date")
    metrics = {
        name: zero_if_null(when(is_original_date, col(name)))
        for name in totals.columns[1:]
    }
    return date_ranges.withColumn("day", explode("days")).select(
        *named(kpi_date="day", **metrics)
    )


def daily_kpis(period: Period | None, *contributions: DataFrame) -> DataFrame:
    """Sum the output of `build_kpi_contributions` by day and add the cost per lead."""
    amounts = {
        name: to_money(name) for name in ("value_added", "won_value", "ad_spend")
    }
    cost_per_lead = zero_if_null(safe_divide("ad_spend", "total_leads"))
    return sum_by_day(period, *contributions).withColumns(
        {**amounts, "cpl": cost_per_lead}
    )
