"""Cohort drift reports that explain why metrics change after a period closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from funnelhouse.functions.columns import explode_matches, named
from funnelhouse.functions.dates import LOCAL_TIMEZONE, local_day, start_of_day
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.skew import salted_join
from funnelhouse.periods import DAY, Period
from funnelhouse.plans.leads.attribution import get_attributed_leads, is_countable_lead
from funnelhouse.plans.leads.signals import ExtraSignals
from funnelhouse.plans.leads.signals import get_lead_submissions
from funnelhouse.plans.per_contact import join_contact_facts, aggregate_by_contact


def cohort_drift(
    wh: Warehouse, period: Period, closed: Period | None = None
) -> DataFrame:
    """Return records that moved from `closed` (the prior period by default) into `period`.

    Includes leads re-dated by a new form submission, their bookings, and appointments booked in
    `closed` but scheduled in `period`.
    """
    closed = closed or period.prior()
    submission_date = local_day("submitted_at")
    form_dates = aggregate_by_contact(
        get_lead_submissions(wh.whole),
        from_date=F.max(when(closed.has_local("submitted_at"), submission_date)),
        to_date=F.max(submission_date),
    )
    has_moved = (
        (local_day("date_added") < period.since)
        & isnotnull("from_date")
        & period.has_day("to_date")
    )
    contacts = join_contact_facts(wh.contacts, form_dates).withColumn(
        "moved", has_moved
    )
    moved_leads = contacts.filter("moved").selectExpr(
        "'lead_moved' AS drift",
        "contact_id AS record_id",
        "contact_id",
        "from_date",
        "to_date",
    )

    bookings = wh.whole.valid_appointments.select(
        "contact_id",
        *named(
            record_id="appointment_id",
            from_date=local_day("date_added"),
            to_date=local_day("start_time"),
        ),
    )
    crosses_periods = closed.has_day("from_date") & period.has_day("to_date")
    drift_type = explode_matches(
        [(col("moved"), "booking_moved"), (crosses_periods, "meeting_next_month")]
    )
    matched_bookings = salted_join(
        bookings, contacts.select("contact_id", "moved"), "contact_id", "record_id"
    )
    return moved_leads.unionByName(
        matched_bookings.withColumn("drift", drift_type).drop("moved")
    )


def later_lead_activity(wh: Warehouse, period: Period) -> DataFrame:
    """Return the period's countable leads that were active after it, with their activity types.

    A CRM list filtered on last activity no longer shows these leads in the period.
    """
    activity_columns = {
        "new form": "submitted_at",
        "contact updated": "date_updated",
        "deal updated": "deal_updated_at",
        "new appointment": "last_booking.date_added",
    }
    period_end = start_of_day(period.until + DAY, LOCAL_TIMEZONE)
    activity_types = concat_ws(
        ", ",
        *(
            when(col(column) >= period_end, label)
            for label, column in activity_columns.items()
        ),
    )
    extras = ExtraSignals(deals={"deal_updated_at": F.max("updated_at")})
    leads = get_attributed_leads(wh, period.alone(), extras)
    return leads.filter(is_countable_lead() & (activity_types != "")).select(
        "contact_id",
        "email",
        "lead_date",
        "lead_source",
        activity_types.alias("later_activity"),
    )
