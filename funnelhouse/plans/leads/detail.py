"""The wide lead table and its drill-downs, always using the complete attribution rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import ColumnLike, null_as_false, named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.numbers import zero_if_null, safe_divide
from funnelhouse.functions.stages import has_status
from funnelhouse.functions.text import is_non_empty
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike
from funnelhouse.operators.totals import sum_by_key, with_totals
from funnelhouse.periods import Period
from funnelhouse.plans.leads.attribution import (
    aggregate_headline_leads,
    is_valid_lead,
    aggregate_leads,
)
from funnelhouse.plans.leads.cohort import is_upcoming
from funnelhouse.plans.leads.ladders import by_complete_ladder
from funnelhouse.plans.per_contact import SOCIAL_CHANNELS


def lead_detail(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return one denormalized row per contact created, revived or booked in the period."""
    return wh.catalog.with_calendar_name(by_complete_ladder(wh, period.alone())).select(
        "contact_id",
        "email",
        "contact_name",
        "phone",
        "lead_date",
        "created_date",
        "booked_in_range",
        "is_created",
        "is_revived",
        "form_source",
        "utm_source",
        *named(
            dm_channel="channel",
            query_channel="query_channel",
            social_platform=social_platform(),
            refined_source="lead_source",
            pipeline="pipeline_name",
            stage="stage_name",
            status="status",
            calendar_name="calendar_name",
            appt_status="booking.appointment_status",
            appt_booked="booked",
            appt_showed="showed",
            appt_upcoming=is_upcoming(today),
            appt_start_date=local_day("booking.start_time"),
            appt_booked_date="booked_date",
            notes=expr("coalesce(period_bookings[tag], last_booking).title"),
            n_opps="n_opps",
            campaign="campaign",
            is_google_organic="is_google_organic",
            is_query_only="is_query_only",
            form_name="form_name",
            visa="visa_type",
        ),
    )


def lead_drilldown(wh: Warehouse, periods: PeriodsLike, today: date) -> DataFrame:
    """Aggregate headline leads by detailed source, platform (social) and campaign (paid)."""
    source = col("lead_source")
    dimensions = {
        "source": source,
        "social_platform": when(source == V.SOCIAL_MEDIA, social_platform()),
        "campaign": when(source == V.PAID_SOCIAL, col("campaign")),
    }
    metrics = lead_metric_columns(today)
    leads = by_complete_ladder(wh, periods).withColumn(
        "labels", struct(*named(**dimensions))
    )
    totals = aggregate_headline_leads(wh, leads, ["tag", "labels"], **metrics).select(
        "*", "labels.*"
    )
    counts = totals.unpivot(["tag", *metrics], list(dimensions), "dimension", "label")
    return sum_by_key(
        ["tag", "dimension", "label"], counts.dropna(subset="label")
    ).withColumns(
        {
            "booking_rate": safe_divide("booked", "leads"),
            "show_rate": safe_divide("showed", "booked"),
        }
    )


def lead_metric_columns(today: date) -> dict[str, ColumnLike]:
    """Return the per-lead metric expressions shared by a scorecard and its drill-down."""
    return {
        "leads": lit(True),
        "opportunities": "n_opps",
        "booked": "booked",
        "showed": "showed",
        "upcoming": is_upcoming(today),
    }


def inquiry_channels(wh: Warehouse, period: Period) -> DataFrame:
    """Count headline leads and inquiry-only contacts by channel, with bookings and shows.

    Only appointments on a named calendar are counted.
    """
    has_calendar_name = is_non_empty("calendar_name")
    metrics = {
        "inquiries": lit(True),
        "booked": col("booked") & has_calendar_name,
        "showed": col("showed") & has_calendar_name,
    }
    leads = wh.catalog.with_calendar_name(by_complete_ladder(wh, period.alone()))
    totals = aggregate_leads(wh, leads, ["query_channel", "lead_source"], **metrics)
    is_headline_or_inquiry = col("is_headline") | (col("lead_source") == V.QUERIES)
    inquiries = totals.filter(is_headline_or_inquiry & is_non_empty("query_channel"))
    by_channel = inquiries.selectExpr("query_channel AS channel", *metrics)
    return with_totals(by_channel, ["channel"], V.TOTAL).drop("level")


def lead_outcomes(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Count the period's valid leads that are open, lost, won, without a deal, or booked."""
    outcomes = {
        "all": lit(True),
        "open": has_status("open"),
        "lost": has_status("lost", "abandoned"),
        "won": has_status("won"),
        "no_opportunity": ~null_as_false(
            has_status("open", "lost", "abandoned", "won")
        ),
        "booked": col("appt_booked"),
    }
    leads = lead_detail(wh, period, today).filter(is_valid_lead("refined_source"))
    totals = sum_by_key([], leads.select(*named(size=lit(True), **outcomes)))
    return totals.unpivot("size", list(outcomes), "outcome", "leads").select(
        "outcome", "leads", zero_if_null(safe_divide("leads", "size")).alias("share")
    )


def social_platform() -> Column:
    """Return the lead's social conversation channel, or else the form's referring platform."""
    channel = col("channel")
    social_channel = when(channel.isin(*SOCIAL_CHANNELS), channel)
    return coalesce(social_channel, "click_network", lit("Other social"))
