"""Payment gateway totals by payee and by consultation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, substring_index, when

from funnelhouse.functions.columns import case_when, null_as_false, named
from funnelhouse.functions.dates import is_weekday, local_day, utc_day
from funnelhouse.functions.numbers import to_money
from funnelhouse.functions.text import is_non_empty, contains_any, fill_null, trimmed
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import earliest_per_key
from funnelhouse.operators.temporal import nearest_join
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import drop_null_contacts
from funnelhouse.vocabulary import HEAD_OFFICE

# Descriptions have the format '<payee> - <purpose>'. These keywords identify the CRM's own billing.
BILLING_KEYWORDS = ("auto-recharge", "invoice", "subscription", "wallet")
BILLING_PAYEE = "Other / CRM"
OTHER_PAYEE = "Other"

FOLLOW_UP_KEYWORDS = ("followup", "follow up", "follow-up")


def gateway_balance_report(wh: Warehouse, period: Period) -> DataFrame:
    """Sum gross, fees and net per local date and payee, for entries created in the period (UTC)."""
    entries = wh.ledger.filter(period.has_utc("created_at")).select(
        *named(
            local_day=local_day("created_at"), payee=_payee(), transactions=lit(True)
        ),
        "gross",
        "fee",
        "net",
    )
    totals = wh.catalog.with_consultant_named_in(
        sum_by_key(["local_day", "payee"], entries), "payee"
    )
    is_placeholder_payee = col("payee").isin(BILLING_PAYEE, OTHER_PAYEE)
    office = when(is_placeholder_payee, "-").otherwise(fill_null("office", HEAD_OFFICE))
    return totals.select(
        "local_day",
        "payee",
        office.alias("office"),
        "transactions",
        *(to_money(column).alias(column) for column in ("gross", "fee", "net")),
    )


def _payee() -> Column:
    """Parse the payee. A refund repeats its charge's description, so it maps to the same payee."""
    description = regexp_replace(
        trimmed("description"), r"(?i)^REFUND FOR CHARGE \(", ""
    )
    return case_when(
        [
            (
                ~is_non_empty(description)
                | contains_any(description, *BILLING_KEYWORDS),
                BILLING_PAYEE,
            ),
            (
                description.contains(" - "),
                trimmed(substring_index(description, " - ", 1)),
            ),
        ],
        OTHER_PAYEE,
    )


def paid_consultations(wh: Warehouse, period: Period) -> DataFrame:
    """Sum the charges, including instalments, for each paid weekday consultation in the period.

    A charge references only a contact, so it is matched to the paid appointment with the nearest
    booking date. Follow-ups and meetings outside the period are filtered out only after the join;
    otherwise their charges would be matched to the wrong meeting.
    """
    charges = drop_null_contacts(wh.settled_charges).filter(
        "net > 0 AND created_date IS NOT NULL"
    )
    daily_charges = sum_by_key(
        ["contact_id", "day"],
        charges.selectExpr(
            "contact_id", "created_date AS day", "true AS charges", "amount", "net"
        ),
    )

    meeting_date = utc_day("start_time")
    is_eligible = (
        period.has_utc("start_time")
        & is_weekday(meeting_date)
        & ~null_as_false(contains_any("title", *FOLLOW_UP_KEYWORDS))
    )
    paid_appointments = wh.catalog.with_consultant(
        drop_null_contacts(wh.valid_appointments)
    ).filter("is_paid")
    first_daily_bookings = earliest_per_key(
        paid_appointments.withColumn("day", utc_day("date_added")),
        ["contact_id", "day"],
        "date_added",
        "appointment_id",
    ).select(
        "contact_id",
        "day",
        "calendar_id",
        "consultant_id",
        *named(meeting_date=meeting_date, counts=is_eligible),
    )

    keys = ["contact_id", "calendar_id", "meeting_date", "consultant_id"]
    matched = nearest_join(
        daily_charges, first_daily_bookings, "contact_id", "day"
    ).filter("counts")
    totals = sum_by_key(keys, matched.select(*keys, "charges", "amount", "net"))
    return totals.withColumns({"amount": to_money("amount"), "net": to_money("net")})
