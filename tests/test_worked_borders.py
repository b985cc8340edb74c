"""Test precedence, tie-breaking and date boundaries on synthetic data with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from funnelhouse.jobs.loading import queries as loading
from funnelhouse.plans.ads import queries as ads
from funnelhouse.plans.contacts import queries as contacts
from funnelhouse.plans.revenue import queries as revenue
from funnelhouse.plans.reviews import queries as reviews
from funnelhouse.plans.staff import queries as staff
from funnelhouse.plans.web import queries as web
from funnelhouse.sources import feeds
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import LandingBuilder, at

PAID_SOCIAL_ATTRIBUTIONS = [{"source": "PAID SOCIAL"}]


def run(query, landing: LandingBuilder, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(query(landing.spark, landing.write()), *columns)


def july(day: int) -> date:
    return date(2026, 7, day)


def test_appointment_uses_first_nonzero_amount(landing):
    zero, first, later = (
        {"amountpaid": Decimal(0), "amount": Decimal(n)} for n in (0, 30, 99)
    )
    args = ("c1", "2026-07-01", "2026-07-02")
    landing.appointment(
        *args, "SHOW", payment_details=zero, payment=first, meta={"payment": later}
    )
    landing.appointment(
        *args, "No Show", meta={"payment": later | {"total_amount": Decimal(-5)}}
    )
    landing.appointment(*args, "invalid", calendar_id="unlisted")
    landing.appointment(*args, "shown")
    columns = ("appointment_id", "consultant_id", "outcome", "amount_paid")
    assert [row[1:] for row in run(loading.load_appointments, landing, *columns)] == [
        ("ada", "show", 30),
        ("ada", "noshow", -5),
        (None, "cancelled", 0),
        ("ada", "pending", 0),
    ]


def test_refund_replaces_payment_matched_by_id_or_alt_id(landing):
    landing.add(feeds.PAYMENTS, id="p1", amount=Decimal(90), currency="AUD")
    landing.add(
        feeds.PAYMENTS,
        id="",
        alt_id="p1",
        amount=Decimal(90),
        amount_refunded=Decimal(9),
    )
    landing.add(feeds.PAYMENTS, id="p2", alt_id="p1")
    landing.add(feeds.PAYMENTS, id="", amount=Decimal(5))
    columns = ("transaction_id", "amount", "amount_refunded", "currency")
    assert run(loading.load_payments, landing, *columns) == [
        ("p1", 90, 9, None),
        ("p2", None, 0, None),
    ]


def test_social_conversation_keeps_channel_after_sms(landing):
    for conv_type, message_type, timestamp in [
        ("type_instagram", "TYPE_SMS", "\xa086400000 "),
        ("TYPE_WHATSAPP", "TYPE_FB_MESSENGER", "2026-07-01T10:00:00+10:00"),
        ("TYPE_PHONE", None, "2026-02-30T00:00:00"),
        (None, "TYPE_NO_SHOW", "2026-07-01T10:00:00"),
    ]:
        types = {"conv_type": conv_type, "last_message_type": message_type}
        landing.record(feeds.CONVERSATIONS, **types, last_message_date=timestamp)
    columns = ("conversation_id", "channel", "last_message_at")
    assert [row[1:] for row in run(loading.load_conversations, landing, *columns)] == [
        ("Instagram", at("1970-01-02")),
        ("Facebook", at("2026-07-01")),
        ("Other", None),
        ("Phone/SMS", at("2026-07-01T10:00:00")),
    ]


def test_payment_is_attributed_once_to_payers_latest_form_and_deal(landing):
    def pay(contact_id: str, paid_at: str, amount: int, refunded: int = 0) -> None:
        amounts = {"amount": Decimal(amount), "amount_refunded": Decimal(refunded)}
        fields = {
            "contact_id": contact_id,
            "status": "SUCCEEDED",
            "created_at": at(paid_at),
        }
        landing.record(feeds.PAYMENTS, **fields, **amounts)

    landing.contact("client", city="vic")
    landing.form("client", "2026-08-02", campaign="Spring")
    landing.form("client", "2026-08-02", source="direct traffic")
    for pipeline in ("L2C-Education", "CLT-Visa", "unlisted"):
        landing.deal("client", pipeline=pipeline)
    pay("client", "2026-07-01", 50, refunded=5)
    pay("client", "2026-07-31T23:59:59", 30)
    pay("client", "2026-08-01", 1_000)
    landing.contact("friend", attributions=[{"source": "Referral"}])
    pay("friend", "2026-07-15", 25)
    pay("stranger", "2026-07-15", 1_000)

    assert run(revenue.revenue_by_source, landing) == [
        ("Direct", 1, 75, july(31), 0.75),
        ("Referral", 1, 25, july(15), 0.25),
    ]
    assert run(revenue.revenue_by_service_region, landing) == [
        ("Paid consultations", "Unidentified", 1, 25),
        ("Visa applications", "Melbourne", 1, 75),
    ]


def test_web_metrics_include_dates_from_any_report(landing):
    def report(name: str, day: str, **fields) -> None:
        landing.add(feeds.WEB_REPORTS, site="s", report=name, report_date=day, **fields)

    def search(
        name: str, value: str, clicks: int, impressions: int | None, day: int = 3
    ) -> None:
        metrics = {
            "click_count": clicks,
            "impressions": impressions,
            "avg_position": Decimal(day),
        }
        report(
            "search",
            str(july(day)),
            dimension_name=name,
            dimension_value=value,
            **metrics,
        )

    report(
        "sessions",
        "20260701",
        city="Melbourne, Sydney",
        sessions=3,
        bounce_rate=Decimal("0.5"),
    )
    report("sessions", "20260701", sessions=4, key_events=2)
    report("events", "20260702", event_name="generate_lead", event_count=5)
    report("events", "20260704", event_name="scroll", event_count=5)
    search("device", "mobile", 1, 10)
    search("query", "visa", 1, 10, day=1)
    search("query", "visa", 1, 30, day=5)
    search("query", "Visa", 2, 40)
    search("query", "study", 2, 41)
    search("page", "/", 9, None)

    assert run(web.web_daily_trend, landing) == [
        (july(1), 7, 5.5, 0, 0, 0, None),
        (july(2), 0, 0, 5, 0, 0, None),
        (july(3), 0, 0, 0, 1, 10, 3),
    ]
    assert run(web.traffic_by_region, landing) == [
        ("Others", july(1), 3, 1.5, 0, 0),
        ("Unidentified", july(1), 4, 4, 0, 2),
    ]
    assert run(web.top_search_results, landing) == [
        ("page", 1, "/", 9, 0, None),
        ("query", 1, "study", 2, 41, 3),
        ("query", 2, "Visa", 2, 40, 3),
        ("query", 3, "visa", 2, 40, 4),
    ]


def test_appointments_use_utc_weekdays_and_bookings_use_local_weeks(landing):
    landing.contact("c1")
    paid = {"payment": {"amount": Decimal(40)}}
    landing.appointment(
        "c1", "2026-07-05T13:59:59", "2026-07-10T23:59:59", "SHOWED", **paid
    )
    landing.appointment("c1", "2026-07-05T14:00:00", "2026-07-10", "no-show")
    landing.appointment("c1", "2026-07-06", "2026-07-10", "Cancelled")
    landing.appointment("c1", "2026-07-06", "2026-07-10", None)
    landing.appointment("c1", "2026-07-06", "2026-07-11")
    landing.appointment("c1", "2026-07-06", "2026-07-13", calendar_id=None)
    landing.appointment("stranger", "2026-07-06", "2026-07-10")

    assert run(staff.appointment_stats, landing) == [
        ("(none)", july(13), 1, 1, 0, 0, 0, 0, 0),
        ("k_ada", july(10), 3, 0, 1, 0, 1, 1, 40),
    ]
    assert run(staff.weekly_booking_modes, landing) == [
        (date(2026, 6, 29), "ada", 1, 0, 1),
        (july(6), "ada", 4, 0, 4),
    ]


def test_utm_fields_and_platform_come_from_latest_form(landing):
    for contact_id in ("tagged", "writer", "silent"):
        landing.contact(contact_id)
    landing.form("tagged", referrer="https://instagram.example")
    url = "https://x.test/?utm_source=&utm_source=Facebook+Ad&utm_medium=a%2Bb&utm_campaign=c+%20"
    landing.form("tagged", url=url, referrer="https://google.example", source="")
    landing.form("tagged", campaign="undated", created_at=None)
    for message_type in ("TYPE_GMB", "TYPE_WHATSAPP", "TYPE_SMS"):
        landing.thread("writer", message_type)

    assert [row[2:] for row in run(contacts.latest_utm, landing)] == [
        ("Facebook Ad", "a+b", "c %20", None, None, None)
    ]
    assert run(contacts.lead_platform, landing) == [
        ("silent", "Other / Unknown"),
        ("tagged", "Facebook / Meta"),
        ("writer", "WhatsApp"),
    ]


def test_returning_leads_are_grouped_by_raw_email(landing):
    for contact_id, created, source in (
        ("a", "2025-01-02", " b -- ad "),
        ("b", "2026-06-30", " "),
    ):
        landing.contact(
            contact_id, email="same@example.com", attributions=PAID_SOCIAL_ATTRIBUTIONS
        )
        landing.deal(contact_id, created=created, source=source)
    landing.deal("a", created="2026-07-01", source="too new")
    landing.form("a", "2026-07-02", campaign="Spring")
    landing.form("b", "2026-07-09")
    assert run(ads.returning_leads, landing) == [
        ("same@example.com", date(2025, 1, 2), "(none) ; b", july(9), "Spring")
    ]


def test_executive_cards_count_appointments_with_education_deal_of_any_age(landing):
    for contact_id in ("new", "veteran", "visa"):
        landing.contact(contact_id, city="NSW")
    landing.deal(
        "new", "COE Received", created="2026-07-31T23:59:59", monetary_value=Decimal(7)
    )
    landing.appointment("new", "2026-07-01", "2026-07-02", "invalid")
    landing.deal("veteran", created="2024-01-01")
    landing.appointment("veteran", "2026-07-01", "2026-08-05", "showed")
    landing.appointment("veteran", "2026-07-01", "2026-08-05T00:00:01", "showed")
    landing.appointment("veteran", "2026-05-31", "2026-06-02", "noshow")
    landing.deal("visa", "Visa Appointment Booked", "L2C-Visa")
    landing.appointment("visa", "2026-07-01", "2026-07-02", "showed")

    assert [
        row
        for row in run(reviews.executive_cards_by_region, landing)
        if "Sydney" in row
    ] == [
        ("current", "Sydney", 1, 7, 1, 1, 1, 1, 1, 1, 1),
        ("prior", "Sydney", 0, 0, 0, 0, 0, 1, 0, None, 0),
    ]
