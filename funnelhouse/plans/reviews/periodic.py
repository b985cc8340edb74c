"""Lead metrics over time.

Cohorts are not additive: a contact can be a lead in several periods, with a different source in
each. A report therefore either computes one cohort and buckets it, or computes one per period.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import any_row_matches, case_when, named
from funnelhouse.functions.dates import bucket_start
from funnelhouse.functions.numbers import converted, decimal_literal, safe_divide
from funnelhouse.functions.stages import at_or_past
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import (
    PeriodsLike,
    PeriodTable,
    build_date_spine,
    build_period_rows,
    tag_periods,
)
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period, tagged
from funnelhouse.plans.leads.attribution import (
    get_attributed_leads,
    aggregate_headline_leads,
    is_countable_lead,
    is_paid_lead,
    is_valid_lead,
    aggregate_leads,
    source_group,
)
from funnelhouse.plans.leads.signals import ExtraSignals
from funnelhouse.plans.per_contact import join_contact_facts, get_latest_appointment
from funnelhouse.plans.revenue.conversions import conversions

# Management report views, as name -> (grain, number of periods shown).
MANAGEMENT_VIEWS = {
    "day": ("day", 14),
    "week": ("saturday_week", 8),
    "month": ("month", 6),
    "quarter": ("quarter", 4),
    "year": ("year", 2),
}


@dataclass(frozen=True)
class EnrolmentGoal:
    """The first month's enrolment target and its monthly growth factor."""

    first_target: float = 50
    growth: float = 1.16


DEFAULT_GOAL = EnrolmentGoal()


def business_review(
    wh: Warehouse, period: Period, exchange_rate: Decimal, grain: str = "week"
) -> DataFrame:
    """Return paid, organic and consultant metrics per bucket, using one cohort for the period."""
    bucket_col = f"{grain}_start"
    organic_group = when(~is_paid_lead(), source_group())
    leads = wh.catalog.with_consultant(
        get_attributed_leads(wh, period.alone())
    ).withColumns(
        {bucket_col: bucket_start("lead_date", grain), "organic": organic_group}
    )
    counts = aggregate_leads(
        wh, leads, [bucket_col, "organic", "consultant_id"], **_lead_count_conditions()
    )
    segment_cols = named(
        paid="account_label", organic="organic", consultant="consultant_id"
    )
    keys = [bucket_col, "block", "segment"]
    segments = counts.filter("is_headline").unpivot(
        [bucket_col, *_lead_count_conditions()], segment_cols, *keys[1:]
    )
    ads = wh.catalog.with_account_label(wh.ad_days(period)).select(
        bucket_start("report_date", grain).alias(bucket_col),
        *named(block=lit("paid"), segment="account_label"),
        "spend",
        "link_clicks",
    )
    totals = sum_by_key(keys, segments, ads)

    is_paid = col("block") == "paid"
    spend = when(is_paid, converted("spend", exchange_rate))
    return totals.filter("segment IS NOT NULL").select(
        *keys,
        "leads",
        "booked",
        "showed",
        *named(
            show_rate=safe_divide("showed", "booked"),
            spend=spend,
            link_clicks=when(is_paid, col("link_clicks")),
            cpl=safe_divide(spend, "leads"),
            cost_per_booking=safe_divide(spend, "booked"),
        ),
    )


def management_period_report(
    wh: Warehouse,
    today: date,
    exchange_rate: Decimal,
    views: Mapping[str, tuple[str, int]] = MANAGEMENT_VIEWS,
) -> DataFrame:
    """Return paid and organic leads, conversions and ad spend for recent periods at several grains.

    Each view uses one cohort across all its periods, with the complete attribution rules. The
    current period ends today. Paid leads do not require an ad account in this report.
    """
    view_periods = {
        name: Period.last(count, grain, today) for name, (grain, count) in views.items()
    }

    def build_bucket_keys(date_col: str) -> list[Column]:
        tag = col("tag")
        start_cases = [
            (tag == name, bucket_start(date_col, grain))
            for name, (grain, _) in views.items()
        ]
        return named(grain=tag, period_start=case_when(start_cases))

    leads = get_attributed_leads(wh.with_complete_attribution(), view_periods).filter(
        is_countable_lead()
    )
    channel_flags = {
        f"{channel}_{name}": in_channel & condition
        for channel, in_channel in (
            ("paid", is_paid_lead()),
            ("organic", ~is_paid_lead()),
        )
        for name, condition in _lead_count_conditions().items()
    }
    conversion_flags = named(
        coes=col("conv_type") == "COE", pocs=col("conv_type") == "POC"
    )
    ads = tag_periods(wh.ad_days(*view_periods.values()), "report_date", view_periods)
    date_spine = build_period_rows(wh.spark, view_periods).withColumn(
        "day", explode(sequence("since", "until"))
    )
    totals = sum_by_key(
        ["grain", "period_start"],
        date_spine.select(*build_bucket_keys("day"), lit(True).alias("days")),
        leads.select(*build_bucket_keys("lead_date"), *named(**channel_flags)),
        conversions(wh, view_periods).select(
            *build_bucket_keys("changed_date"), *conversion_flags
        ),
        ads.select(*build_bucket_keys("report_date"), "spend", "link_clicks"),
    )

    spend = converted("spend", exchange_rate)
    booked = expr("paid_booked + organic_booked")
    return totals.select(
        "grain",
        "period_start",
        expr("period_start + int(days - 1) AS period_end"),
        *channel_flags,
        "coes",
        "pocs",
        *named(
            ad_spend=spend,
            link_clicks="link_clicks",
            cpl=safe_divide(spend, "paid_leads"),
            cost_per_booking=safe_divide(spend, "paid_booked"),
            booking_rate=safe_divide(booked, expr("paid_leads + organic_leads")),
            show_rate=safe_divide(expr("paid_showed + organic_showed"), booked),
        ),
    )


def consultant_enrolments(
    wh: Warehouse, period: Period, grain: str = "week"
) -> DataFrame:
    """Count enrolments per bucket, attributed to the consultant of the latest appointment."""
    enrolments = conversions(wh, period.alone()).filter("conv_type = 'COE'")
    latest_appointments = wh.catalog.with_consultant(
        get_latest_appointment(wh.valid_appointments, "calendar_id")
    )
    return (
        join_contact_facts(enrolments, latest_appointments)
        .fillna(V.UNASSIGNED, "consultant_id")
        .groupBy(
            bucket_start("changed_date", grain).alias(f"{grain}_start"), "consultant_id"
        )
        .agg(F.count("*").alias("enrolments"))
    )


def period_lead_metrics(
    wh: Warehouse, periods: DataFrame | Iterable[Period]
) -> DataFrame:
    """Count new leads, bookings and shows, computing a separate cohort for each period.

    `periods` is an iterable of any length or a DataFrame with `since` and `until` columns.
    Periods may overlap.
    """
    keys = ["since", "until"]
    date_ranges = periods.select(keys) if isinstance(periods, DataFrame) else periods
    period_table = PeriodTable.of(wh.spark, date_ranges)
    leads = get_attributed_leads(wh, period_table).filter(is_countable_lead())
    totals = sum_by_key(
        keys,
        period_table.rows.select(keys),
        leads.select(*keys, *named(**_lead_count_conditions())),
    )
    return totals.withColumnsRenamed(
        {"since": "period_start", "until": "period_end"}
    ).withColumns(
        {
            "booking_rate": safe_divide("booked", "leads"),
            "show_rate": safe_divide("showed", "booked"),
        }
    )


def tier_lead_metrics(wh: Warehouse, period: Period) -> DataFrame:
    """Return `period_lead_metrics` for each ten-day tier of the period."""
    return period_lead_metrics(wh, period.split("tier"))


def trailing_lead_metrics(wh: Warehouse, period: Period, days: int = 7) -> DataFrame:
    """Return `period_lead_metrics` over a trailing window of `days` for each day of the period.

    This is not a rolling sum of daily metrics: a lead who enters on two days in the same window
    is counted once.
    """
    window_ends = build_date_spine(wh.spark, period, "until")
    return period_lead_metrics(
        wh, window_ends.withColumn("since", date_sub("until", days - 1))
    )


def booking_trend_overlay(wh: Warehouse, period: Period) -> DataFrame:
    """Count bookings and shows by day, week and month for the current and prior periods.

    Prior-period dates are shifted to align with the current period.
    """
    offset_days = datediff(lit(period.since), "since")
    leads = get_attributed_leads(wh, period.with_prior())
    aligned_leads = leads.withColumn(
        "day", date_add("booked_date", offset_days)
    ).filter(period.has_day("day"))
    bookings = aggregate_headline_leads(
        wh, aligned_leads, ["tag", "day"], booked="booked", showed="showed"
    )
    bucket_cols = [
        bucket_start("day", grain).alias(grain) for grain in ("day", "week", "month")
    ]
    unpivoted = bookings.unpivot(
        ["tag", "booked", "showed"], bucket_cols, "grain", "bucket_start"
    )
    return sum_by_key(["grain", "bucket_start", "tag"], unpivoted)


def period_figures(
    wh: Warehouse, periods: PeriodsLike | DataFrame, exchange_rate: Decimal
) -> DataFrame:
    """Return the key metrics for each period. Lead counts include booking-only contacts."""
    extra_signals = ExtraSignals(
        deals={"visa_booked": any_row_matches(at_or_past(V.VISA, V.VISA_BOOKED_ORDER))}
    )
    period_table = PeriodTable.of(wh.spark, periods)
    ads = tag_periods(wh.ad_days(period_table.span), "report_date", period_table)
    leads = get_attributed_leads(wh, period_table, extra_signals).filter(
        is_valid_lead()
    )
    lead_flags = named(
        leads=lit(True), paid_leads=is_paid_lead(), organic_leads=~is_paid_lead()
    )
    keys = ["tag", "since", "until"]
    totals = sum_by_key(
        keys,
        period_table.rows,
        leads.select(*keys, *lead_flags, "booked", "showed", "visa_booked"),
        conversions(wh, period_table).selectExpr(*keys, "conv_type = 'COE' AS coes"),
        ads.selectExpr(*keys, "spend AS ad_spend"),
    )
    return totals.withColumn("ad_spend", converted("ad_spend", exchange_rate))


def goal_tracking(
    wh: Warehouse,
    period: Period,
    exchange_rate: Decimal,
    goal: EnrolmentGoal = DEFAULT_GOAL,
) -> DataFrame:
    """Compare monthly enrolments to a compounding target, including costs and required leads."""
    totals = period_figures(wh, tagged(period.split("month")), exchange_rate)
    month_window = Window.partitionBy().orderBy("since")
    target = goal.first_target * F.pow(
        lit(goal.growth), row_number().over(month_window) - 1
    )
    spend, leads = col("ad_spend"), col("leads")
    max_recent_leads = greatest(leads, lag(leads).over(month_window), lit(1))
    return totals.select(
        *named(
            month_start="since",
            leads=leads,
            coes="coes",
            ad_spend=spend,
            coe_target=target,
            attainment=safe_divide("coes", target),
            cost_per_lead=safe_divide(spend, leads),
            cost_per_coe=safe_divide(spend, "coes"),
            leads_needed=safe_divide(target * leads, "coes"),
            suggested_leads=bround(
                max_recent_leads * decimal_literal(goal.growth)
            ).cast("bigint"),
        )
    )


def _lead_count_conditions() -> dict[str, Column]:
    return {"leads": lit(True), "booked": col("booked"), "showed": col("showed")}
