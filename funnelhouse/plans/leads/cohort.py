"""Lead cohorts: contacts who were created, revived or booked in a period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from funnelhouse.functions.columns import case_when, null_as_false
from funnelhouse.functions.dates import LOCAL_TIMEZONE, local_day, start_of_day
from funnelhouse.functions.identity import is_auto_responder
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import (
    PeriodsLike,
    explode_candidate_periods,
    in_own_period,
    get_bounding_period,
)
from funnelhouse.periods import Period
from funnelhouse.plans.leads.signals import (
    NO_EXTRA_SIGNALS,
    ExtraSignals,
    build_contact_signals,
)


def build_cohorts(
    wh: Warehouse, periods: PeriodsLike, extras: ExtraSignals = NO_EXTRA_SIGNALS
) -> DataFrame:
    """Return one row per period `tag` and lead with all signals, in one pass for all periods.

    Revival is based on the contact's latest submission overall, so a later submission removes a
    revived lead from an earlier period. `booking` is the lead's appointment, or null if it was
    booked before `lead_date` and so cannot be attributed to this lead. `is_lead` is false only for
    rows retained by `extras.keep`.
    """
    is_person = ~is_auto_responder("contact_name")
    contacts = (
        build_contact_signals(wh, periods, extras)
        .filter(
            is_person & _was_active(get_bounding_period(periods)) | expr(extras.keep)
        )
        .withColumns(
            {
                "created_date": local_day("date_added"),
                "submitted_date": local_day("submitted_at"),
            }
        )
    )
    in_cohort = expr("is_created OR is_resubmitted OR booked_in_range")
    cohorts = (
        explode_candidate_periods(
            contacts, periods, ["created_date", "submitted_date"], "booking_periods"
        )
        .withColumns(
            {
                "is_created": null_as_false(in_own_period("created_date")),
                "is_resubmitted": null_as_false(in_own_period("submitted_date")),
                "booked_in_range": expr("period_bookings[tag] IS NOT NULL"),
                "booking": expr("coalesce(period_bookings[tag], last_booking)"),
            }
        )
        .withColumn("is_lead", is_person & in_cohort)
        .filter(col("is_lead") | expr(extras.keep))
    )

    booked_date = local_day("booking.date_added")
    lead_date = case_when(
        [
            (col("is_created"), col("created_date")),
            (col("is_resubmitted"), col("submitted_date")),
        ],
        booked_date,
    )
    is_booked = null_as_false(booked_date >= lead_date)
    return cohorts.withColumns(
        {
            "lead_date": lead_date,
            "is_revived": expr(
                "is_resubmitted AND coalesce(created_date < since, true)"
            ),
            "booked": is_booked,
            "booked_date": when(is_booked, booked_date),
            "booking": when(is_booked, col("booking")),
            "calendar_id": when(is_booked, col("booking.calendar_id")),
            "showed": is_booked & expr("booking.outcome = 'show'"),
        }
    )


def _was_active(bounding_period: Period) -> Column:
    """Check whether the contact could be a lead in any period within `bounding_period`."""
    has_booked = col("last_booking.date_added") >= start_of_day(
        bounding_period.since, LOCAL_TIMEZONE
    )
    return (
        bounding_period.has_local("date_added")
        | bounding_period.has_local("submitted_at")
        | has_booked
    )


def is_upcoming(today: date) -> Column:
    """Check whether the lead's appointment is upcoming, which lowers recent show rates."""
    booking = col("booking")
    return null_as_false(
        (booking["outcome"] == "pending")
        & (booking["start_time"] > start_of_day(today))
    )


def lead_cohort(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return the period's leads with their cohort entry flags and resulting appointment."""
    return build_cohorts(wh, period.alone()).select(
        "contact_id",
        "lead_date",
        "is_created",
        "is_revived",
        "booked",
        "booked_date",
        "calendar_id",
        "showed",
        is_upcoming(today).alias("upcoming"),
    )
