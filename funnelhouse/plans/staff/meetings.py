"""Appointment metrics by calendar, week and capacity. Meeting dates are in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import PAID_CLASS
from funnelhouse.functions.columns import null_as_false, named
from funnelhouse.functions.dates import bucket_start, is_weekday, local_day, utc_day
from funnelhouse.functions.numbers import to_money, safe_divide
from funnelhouse.functions.text import is_one_of, contains_any, fill_null
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import build_date_spine
from funnelhouse.operators.skew import salted_join
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.contacts.sources import get_contacts_with_source
from funnelhouse.plans.per_contact import join_contact_facts, filter_known_contacts

STATUSES = ("confirmed", "showed", "noshow", "cancelled")


def filter_weekday_appointments(appointments: DataFrame, period: Period) -> DataFrame:
    """Filter to Monday-to-Friday appointments in the period and add `meeting_date`."""
    period_appointments = appointments.filter(period.has_utc("start_time"))
    return period_appointments.withColumn("meeting_date", utc_day("start_time")).filter(
        is_weekday("meeting_date")
    )


def is_online() -> Column:
    return null_as_false(contains_any("calendar_name", "online"))


def count_known_contact_meetings(
    wh: Warehouse, period: Period, *keys: str
) -> DataFrame:
    """Count weekday meetings by status and sum the amount paid, per known contact and `keys`."""
    meetings = filter_weekday_appointments(
        wh.whole.tracked_appointments, period
    ).select(
        "contact_id",
        *keys,
        lit(True).alias("appointments"),
        *(is_one_of("appointment_status", status).alias(status) for status in STATUSES),
        *named(paid_count=col("amount_paid") > 0, paid_total="amount_paid"),
    )
    return filter_known_contacts(wh, sum_by_key(["contact_id", *keys], meetings))


def appointment_stats(wh: Warehouse, period: Period) -> DataFrame:
    """Count weekday meetings by status and sum the amount paid, per calendar and day."""
    keys = ["calendar_id", "meeting_date"]
    counts = count_known_contact_meetings(wh, period, *keys).drop("contact_id")
    totals = sum_by_key(
        keys, counts.withColumn("calendar_id", fill_null("calendar_id", V.NONE))
    )
    return totals.withColumn("paid_total", to_money("paid_total"))


def appointment_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return each meeting counted in `appointment_stats` with its contact and latest source."""
    meetings = filter_weekday_appointments(wh.whole.tracked_appointments, period)
    contacts = get_contacts_with_source(wh).select(
        "contact_id", "contact_name", "email", "latest_source"
    )
    return salted_join(
        meetings, contacts, "contact_id", spread_by="appointment_id"
    ).selectExpr(
        "appointment_id",
        "contact_id",
        "calendar_id",
        "contact_name",
        "email",
        "appointment_status",
        "outcome",
        "start_time",
        "date_added AS booked_at",
        "amount_paid",
        "latest_source",
    )


def daily_bookings(wh: Warehouse, period: Period) -> DataFrame:
    """Count bookings and shows by UTC booking date."""
    bookings = wh.tracked_appointments.filter(period.has_utc("date_added"))
    return bookings.groupBy(utc_day("date_added").alias("booked_date")).agg(
        *named(bookings=count("*"), shows=count_if(col("outcome") == "show"))
    )


def weekly_booking_modes(wh: Warehouse) -> DataFrame:
    """Count online and on-site bookings per consultant and booking week, in local time."""
    active_appointments = wh.valid_appointments.filter(
        isnotnull("date_added")
        & ~null_as_false(is_one_of("appointment_status", "cancelled"))
    )
    bookings = wh.catalog.with_calendar_name(
        wh.catalog.with_consultant(active_appointments)
    )
    booking_cols = named(
        week_start=bucket_start(local_day("date_added"), "week"),
        online=is_online(),
        onsite=~is_online(),
        total=lit(True),
    )
    assigned_bookings = bookings.filter("consultant_id IS NOT NULL").select(
        "consultant_id", *booking_cols
    )
    return sum_by_key(["week_start", "consultant_id"], assigned_bookings)


def slot_utilisation(
    wh: Warehouse,
    period: Period,
    grain: str = "saturday_week",
    slots_per_day: int = V.SLOTS_PER_DAY,
) -> DataFrame:
    """Compare paid and organic bookings to consultant capacity for each bucket of the period."""
    week_start = bucket_start("meeting_date", grain).alias("week_start")
    meetings = filter_weekday_appointments(wh.valid_appointments, period).select(
        "contact_id",
        week_start,
        *named(bookings=lit(True), shows=col("outcome") == "show"),
    )
    paid_source_contacts = wh.contacts.filter(col("source_class") == PAID_CLASS)
    contact_totals = sum_by_key(["contact_id", "week_start"], meetings)
    bookings = join_contact_facts(
        contact_totals, paid_source_contacts.selectExpr("contact_id", "true AS paid")
    ).selectExpr(
        "week_start",
        "IF(paid, bookings, 0) AS paid_bookings",
        "IF(paid, shows, 0) AS paid_shows",
        "IF(paid, 0, bookings) AS organic_bookings",
        "IF(paid, 0, shows) AS organic_shows",
    )

    consultant_count = wh.catalog.consultants().agg(count("*")).scalar()
    slots = when(is_weekday("meeting_date"), consultant_count * slots_per_day).alias(
        "slots"
    )
    capacity = build_date_spine(wh.spark, period, "meeting_date").select(
        week_start, slots
    )

    total_bookings = expr("paid_bookings + organic_bookings")
    return sum_by_key(["week_start"], bookings, capacity).withColumns(
        {
            "free_slots": greatest(col("slots") - total_bookings, lit(0)),
            "fill_rate": safe_divide(total_bookings, "slots"),
            "show_rate": safe_divide(
                expr("paid_shows + organic_shows"), total_bookings
            ),
        }
    )
