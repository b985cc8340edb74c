"""Test tie-breaking, nulls and thresholds in loads and reports against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pytest import approx

from funnelhouse.jobs.loading import queries as loading
from funnelhouse.plans.ads.queries import campaign_performance
from funnelhouse.plans.funnels.queries import journey_velocity, milestone_flags
from funnelhouse.plans.leads.queries import (
    contact_crm_evidence,
    contact_tracking_evidence,
)
from funnelhouse.plans.staff.queries import slot_utilisation
from funnelhouse.plans.web.queries import web_scorecard
from funnelhouse.sources import feeds
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import LandingBuilder, at


def run(query, landing: LandingBuilder, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(query(landing.spark, landing.write()), *columns)


def custom(*pairs: tuple[str, str]) -> list[dict]:
    return [{"id": key, "value": value} for key, value in pairs]


def test_tracking_evidence(landing):
    landing.ad_day("Spring | Visa", "2026-07-01", "1.00")
    landing.ad_day("A & B", "2026-07-01", "1.00")
    for contact_id in ("decoded", "escaped", "facebook", "search"):
        landing.contact(contact_id)
    landing.form(
        "decoded", url="https://x.example/?utm_campaign=spring+%7C%20visa&utm_source=FB"
    )
    landing.form("escaped", url="https://x.example/?utm_campaign=A%26B&utm_medium=GBP")
    landing.thread("facebook", "TYPE_FACEBOOK")
    landing.deal("facebook", "Query Open", "Query Management")
    landing.deal("facebook", pipeline="unlisted")
    landing.form("search", url="https://x.example/?utm_source=chatgpt.com")
    landing.contact(
        "stored", custom_fields=custom(("latest_source", "SPRING VISA -- ad 1"))
    )
    landing.contact("touched", attributions=[{"utm_campaign": "Spring | Visa"}])

    assert run(contact_tracking_evidence, landing) == [
        (
            "decoded",
            "Study Plan",
            "fb",
            "spring | visa",
            True,
            True,
            False,
            False,
            False,
        ),
        ("escaped", "Study Plan", None, "A%26B", False, False, False, True, False),
        ("facebook", None, None, None, False, True, False, False, True),
        ("search", "Study Plan", "chatgpt.com", None, False, False, True, False, False),
        ("stored", None, None, "SPRING VISA", True, False, False, False, False),
        ("touched", None, None, "Spring | Visa", False, False, False, False, False),
    ]


def test_crm_evidence(landing):
    for contact_id in ("asker", "booker", "caller", "payer", "payer_in_funnel"):
        landing.contact(contact_id)
    landing.thread("asker", "TYPE_SMS")
    landing.thread("booker", "TYPE_EMAIL")
    landing.appointment("booker", "2026-07-01", "2026-07-02")
    landing.thread("caller", "TYPE_CALL")
    for contact_id in ("caller", "payer_in_funnel"):
        landing.deal(contact_id)
    for contact_id in ("payer", "payer_in_funnel"):
        landing.record(
            feeds.PAYMENTS, contact_id=contact_id, status="Succeeded", amount=Decimal(5)
        )
    attributions = [{"source": "unheard of"}, {"source": "DIRECT TRAFFIC"}]
    sources = custom(
        ("lead_source", "Walk-in"), ("lead_source", "Chatbot"), ("lead_source", "")
    )
    landing.contact("declared", attributions=attributions, custom_fields=sources)

    assert run(contact_crm_evidence, landing) == [
        ("asker", "SMS", None, "Queries"),
        ("booker", "Email", None, "Direct Bookings"),
        ("caller", "Call", None, "Direct call"),
        ("declared", None, "Direct", "Web Chat"),
        ("payer", None, None, "Legacy CRM"),
        ("payer_in_funnel", None, None, "Unknown"),
    ]


def test_load_contacts_extracts_attribution_and_custom_fields(landing):
    first = {
        "utm_session_source": "",
        "source": "a",
        "utm_medium": "m",
        "utm_campaign": "first",
    }
    last = {
        "utm_session_source": "b",
        "source": "x",
        "medium": "n",
        "campaign": "plain",
    }
    landing.contact("c1", city="replaced")
    landing.contact("c1", attributions=[first, {"source": "middle"}, last])
    fields = custom(
        ("My_UTM_Medium", "GBP"), ("visa utm_campaign", "own"), ("visa", " 500 ")
    )
    landing.contact(
        "c2", attributions=[], custom_fields=[*fields, *custom(("visa", ""))]
    )
    landing.contact(None)

    columns = ("first_source", "latest_source", "first_medium", "latest_medium")
    columns += ("attribution_campaign", "visa_type", "city")
    assert run(loading.load_contacts, landing, *columns) == [
        ("a", "b", "m", "n", "first", None, None),
        (None, None, "GBP", "GBP", "own", " 500 ", None),
    ]


def test_load_submissions_resolves_form_names_and_page_paths(landing):
    def submit(
        record_id: str, kind: str, form_id: str, parent_name: str | None, url: str
    ) -> None:
        details = {"event_data": {"parent_name": parent_name, "page": {"url": url}}}
        landing.record(
            feeds.SUBMISSIONS, id=record_id, kind=kind, form_id=form_id, details=details
        )

    submit("1", "form", "f_plan", "\xa0Fair ", "https://x.example/Visa%20Help//?a=/b#c")
    submit("2", "form", "cwf-1", "\xa0", "https://x.example?a=1")
    submit("3", "form", "f_plan", None, "")
    submit("4", "survey", "s_quiz", "ignored", "https://x.example/#top")
    submit("5", "survey", "f_plan", "ignored", "")
    assert run(
        loading.load_submissions, landing, "submission_id", "form_name", "page_path"
    ) == [
        ("1", "Fair", "/visa%20help"),
        ("2", "Chat Widget Form", "/"),
        ("3", None, None),
        ("4", "Quiz", "/"),
        ("5", None, None),
    ]


def test_load_ad_windows_sums_lead_actions_and_flags_latest_window(landing):
    counts = [("lead", "2"), ("lead", "3"), ("offsite_conversion.fb_pixel_lead", "n/a")]
    counts += [
        ("offsite_conversion.fb_pixel_custom", "1"),
        ("offsite_lead_add_20_s_calls", "7"),
    ]
    counts += [("video_view", "90"), ("video_view", "40")]
    actions = [
        {"action_type": action_type, "value": value} for action_type, value in counts
    ]
    for start, stop, window_actions in (
        ("01", 30, actions),
        ("02", 30, None),
        ("03", 29, []),
    ):
        window = {
            "grain": "window",
            "date_stop": date(2026, 7, stop),
            "campaign_id": None,
        }
        landing.ad_day(
            "Spring", f"2026-07-{start}", "lots", actions=window_actions, **window
        )

    columns = (
        "campaign_id",
        "spend",
        "form_leads",
        "call_leads",
        "total_leads",
        "video_3s",
    )
    rows = run(loading.load_ad_windows, landing, "date_start", *columns, "is_latest")
    assert [row[1:] for row in rows] == [
        ("", 0, 5, 7, 6, 40, False),
        ("", 0, 0, 0, 0, 0, True),
        ("", 0, 0, 0, 0, 0, False),
    ]


def test_campaign_performance(landing):
    landing.ad_day(
        "Big Sale", "2026-07-31", "100.00", impressions="4000", link_clicks="80"
    )
    landing.ad_day("Retired", "2026-06-30", "50.00")
    for contact_id, campaign in (
        ("a", "big-sale"),
        ("b", "Big Sale"),
        ("c", "Retired"),
    ):
        landing.contact(contact_id, "2026-07-10")
        landing.form(contact_id, campaign=campaign)
    landing.appointment("a", "2026-07-13", "2026-07-20", "showed")
    landing.appointment("b", "2026-07-09", "2026-07-20", "showed")

    assert run(campaign_performance, landing) == [
        (
            "bigsale",
            "Melbourne",
            152,
            4000,
            80,
            2,
            1,
            1,
            0,
            76,
            152,
            1.9,
            38,
            2,
            0.5,
            1,
            3,
            True,
        ),
        (
            "retired",
            "Melbourne",
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            *[None] * 4,
            0,
            None,
            None,
            False,
        ),
    ]


def test_milestone_flags_are_independent_and_ignore_cold_leads_stage(landing):
    landing.contact("parked", "2026-06-30T14:00:00")
    landing.deal("parked", "Cold Leads")
    landing.contact("too_early", "2026-06-30T13:59:59")
    landing.contact("undated", date_added=None)
    landing.form("undated")
    landing.deal("undated", "COE Received", "CLT-Admission")
    landing.deal("undated", "Fee Paid", "L2C-Visa")
    payment = {
        "contact_id": "undated",
        "amount": Decimal(90),
        "amount_refunded": Decimal(20),
    }
    for status in ("succeeded", "failed"):
        landing.record(feeds.PAYMENTS, status=status, **payment)

    assert run(milestone_flags, landing) == [
        ("parked", True, False, False, False, False, False, 36, 0),
        ("undated", False, False, False, True, True, True, 0, 70),
    ]


def test_journey_velocity_keeps_negative_durations_and_interpolates_median(landing):
    for contact_id in ("a", "b", "c", "d"):
        landing.contact(contact_id, "2026-07-10")
    landing.appointment("a", "2026-07-08", "2026-07-12", "showed")
    landing.appointment("b", "2026-07-01", "2026-07-02", "Invalid")
    landing.appointment("b", "2026-07-15", "2026-07-20", None)
    for contact_id in ("c", "d"):
        payment = {"status": "succeeded", "created_at": at("2026-07-11")}
        landing.record(feeds.PAYMENTS, contact_id=contact_id, **payment)

    assert run(journey_velocity, landing) == [
        ("booked_to_showed", 1, 0.5, 4, 4),
        ("lead_to_booked", 2, 0.5, 1.5, 1.5),
        ("showed_to_paid", 2, 2, None, None),
    ]


def test_slot_utilisation_can_exceed_capacity_in_partial_week(landing):
    landing.contact("from_ad", source="Facebook")
    landing.appointment("from_ad", "2026-07-01", "2026-07-31T23:59:59", "showed")
    landing.appointment("from_ad", "2026-07-01", "2026-08-01")
    for _ in range(80):
        landing.appointment("stranger", "2026-07-01", "2026-08-05", None)

    assert run(slot_utilisation, landing)[-3:] == [
        (date(2026, 7, 18), 0, 0, 0, 0, 130, 130, 0, None),
        (date(2026, 7, 25), 1, 1, 0, 0, 130, 129, approx(1 / 130), 1),
        (date(2026, 8, 1), 0, 0, 80, 0, 78, 0, approx(80 / 78), 0),
    ]


def test_web_scorecard_does_not_double_count_sessions_or_searches(landing):
    def add_report(name: str, day: str, **fields) -> None:
        landing.add(feeds.WEB_REPORTS, site="s", report=name, report_date=day, **fields)

    add_report("daily", "20260701", sessions=99)
    add_report(
        "daily",
        "20260701",
        sessions=40,
        engaged_sessions=10,
        total_users=30,
        active_users=20,
    )
    add_report("sessions", "20260531", sessions=7)
    add_report("events", "20260731", event_name="contact_us", event_count=3)
    add_report("events", "20260731", event_name="Contact_Us", event_count=50)
    searches = [("device", "a", 10, 2), ("device", "b", 30, 6), ("page", "", 9, 1)]
    for name, value, impressions, position in searches:
        metrics = {
            "click_count": 1,
            "impressions": impressions,
            "avg_position": Decimal(position),
        }
        add_report(
            "search",
            "2026-07-02",
            dimension_name=name,
            dimension_value=value,
            **metrics,
        )

    assert run(web_scorecard, landing) == [
        ("current", 40, 10, 30, 20, 0.25, 3, 2, 40, 5),
        ("prior", 0, 0, 0, 0, None, 0, 0, 0, None),
    ]
