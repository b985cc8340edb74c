"""Test reports on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import logging
from datetime import date
from decimal import Decimal

from pytest import approx

from funnelhouse.jobs.exchange import queries as exchange
from funnelhouse.jobs.upkeep.queries import warehouse_audit
from funnelhouse.plans.funnels.queries import history_funnel
from funnelhouse.plans.leads import queries as leads
from funnelhouse.plans.revenue.queries import (
    contact_conversions,
    gateway_balance_report,
)
from funnelhouse.plans.reviews.queries import goal_tracking
from funnelhouse.plans.staff.queries import opportunity_breakdown
from funnelhouse.sources import feeds
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import LandingBuilder, at

OLD_DATE = "2025-01-05"


def run(query, landing: LandingBuilder, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(query(landing.spark, landing.write()), *columns)


def add_leads(
    landing: LandingBuilder, day: str, count: int, booked=0, showed=0, campaign=None
) -> None:
    for i in range(count):
        contact_id = f"{day}-{campaign}-{i}"
        landing.contact(contact_id, day)
        if campaign:
            landing.form(contact_id, day, campaign=campaign)
        if i < booked:
            landing.appointment(
                contact_id, day, day, "showed" if i < showed else "noshow"
            )


def add_inquirers(landing: LandingBuilder, day: str, count: int) -> None:
    for i in range(count):
        landing.contact(f"asks-{i}", day)
        landing.thread(f"asks-{i}", "TYPE_SMS")


def add_payment(
    landing: LandingBuilder, contact_id: str, paid_at: str, amount: int, **overrides
) -> None:
    defaults = {
        "status": "succeeded",
        "amount": Decimal(amount),
        "created_at": at(paid_at),
    }
    landing.record(feeds.PAYMENTS, contact_id=contact_id, **(defaults | overrides))


def test_source_scorecard(landing):
    landing.ad_day("Spring Intake", "2026-07-01", "1.00")
    for contact_id, campaign in (
        ("won", "spring%20intake"),
        ("gone", "Spring Intake"),
        ("untraced", "Old"),
    ):
        landing.contact(contact_id)
        landing.form(contact_id, campaign=campaign)
    landing.deal("won", status="WON")
    landing.deal("won", "Query Open", "Query Management", created="2026-07-20")
    landing.appointment("won", "2026-07-11", "2026-07-12", "showed")
    landing.deal("gone", status="abandoned")
    landing.appointment("gone", "2026-07-11", "2026-08-20")
    for contact_id, email in (("friend", "f@example.com"), ("no_address", " ")):
        landing.contact(contact_id, email=email)
        landing.form(contact_id, source="Referral")
    landing.appointment("friend", "2026-06-01", "2026-07-12", "showed")

    assert run(leads.source_scorecard, landing) == [
        ("Paid Leads", 2, 3, 2, 1, 1, 0, 1, 1, 0, 1, 1.0, 0.5, approx(2 / 3)),
        ("Referrals", 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0.0, 0.0, approx(1 / 3)),
        ("Total", 3, 3, 2, 1, 1, 0, 1, 1, 1, 1, approx(2 / 3), 0.5, 1.0),
    ]


def test_executive_kpis(landing):
    landing.ad_day("Spring", "2026-07-31", "50.00")
    landing.ad_day("Spring", "2026-05-31", "100.00")
    add_leads(landing, "2026-07-10", 2, booked=2, showed=1, campaign="Spring")
    add_leads(landing, "2026-07-10", 2)
    add_leads(landing, "2026-06-10", 4)
    add_inquirers(landing, "2026-07-10", 1)
    landing.contact("client", OLD_DATE)
    landing.deal("client", "COE Received")
    landing.deal("client", "Application Submitted", "CLT-Visa")
    add_payment(landing, "client", "2026-07-31T23:00", 90, amount_refunded=Decimal(30))
    add_payment(landing, "client", "2026-06-30T23:00", 80)
    add_payment(landing, "client", "2026-07-02", 500, status="failed")
    add_payment(landing, "stranger", "2026-07-02", 500)

    assert run(leads.executive_kpis, landing) == [
        ("ad_spend", 76, 152, -50, None, True),
        ("blended_cpa", 38, None, None, None, None),
        ("blended_cpl", 19, 38, -50, None, True),
        ("booked", 2, 0, None, None, True),
        ("booking_rate", 0.5, 0, None, 50, True),
        ("conversions", 2, 0, None, None, True),
        ("leads", 4, 4, 0, None, None),
        ("paid_cpl", 38, None, None, None, None),
        ("queries", 1, 0, None, None, True),
        ("revenue", 60, 80, -25, None, False),
        ("show_rate", 0.5, None, None, None, None),
        ("showed", 1, 0, None, None, True),
    ]


def test_kpi_change_flags_at_threshold_boundaries(landing):
    landing.ad_day("Spring", "2026-06-10", "100.00")
    landing.ad_day("Spring", "2026-07-10", "50.00")
    add_leads(landing, "2026-06-10", 100, booked=20, showed=10, campaign="Spring")
    add_leads(landing, "2026-07-10", 100, booked=21, showed=7, campaign="Spring")
    add_leads(landing, "2026-06-10", 50, booked=7)
    add_leads(landing, "2026-07-10", 30, booked=5)
    add_inquirers(landing, "2026-07-10", 70)

    null_metrics = ("blended_cpa", "booked", "booking_rate", "leads", "show_rate")
    assert run(leads.kpi_change_flags, landing) == [
        ("All", "blended_cpa", approx(100 * (27 / 52 - 1)), "good"),
        ("All", "booked", approx(-100 / 27), "steady"),
        ("All", "booking_rate", approx(2), "good"),
        ("All", "leads", approx(-40 / 3), "warn"),
        ("All", "query_share", approx(35), "steady"),
        ("All", "show_rate", approx(700 / 26 - 1000 / 27), "warn"),
        ("Melbourne", "blended_cpa", approx(100 * (10 / 21 - 1)), "good"),
        ("Melbourne", "booked", approx(5), "steady"),
        ("Melbourne", "booking_rate", approx(1), "steady"),
        ("Melbourne", "leads", 0, "steady"),
        ("Melbourne", "show_rate", approx(-50 / 3), "warn"),
        *(("Sydney", metric, None, None) for metric in null_metrics),
    ]


def test_conversions(landing):
    for contact_id in ("a", "b", "c"):
        landing.contact(contact_id, OLD_DATE)
    for deal_id, changed_at in (
        ("d1", "07-31T13:59"),
        ("d2", "07-30T14:00"),
        ("d3", "07-31T14:00"),
    ):
        landing.deal(
            "a",
            "COE Received",
            id=deal_id,
            last_stage_change_at=at(f"2026-{changed_at}"),
        )
    changes = {
        "last_stage_change_at": at("2026-07-02"),
        "last_status_change_at": at("2026-07-03"),
    }
    landing.deal("a", "File Opened", "CLT-Visa", id="d4", status="Won", **changes)
    landing.deal(
        "b", "Initial Received", id="d5", last_status_change_at=at("2026-07-03")
    )
    landing.deal("c", "COE Received", "CLT-Visa")
    landing.deal("c", "No such stage", status="won")
    landing.deal("stranger", "COE Received")

    assert [row[:4] for row in run(contact_conversions, landing)] == [
        ("a", "COE", date(2026, 7, 31), "d2"),
        ("a", "POC", date(2026, 7, 3), "d4"),
        ("b", "COE", date(2026, 7, 10), "d5"),
    ]


def test_history_funnel(landing):
    landing.move(
        landing.deal("moved_on", "Qualifier", status=None),
        "PRE SALES (2)",
        "x",
        OLD_DATE,
    )
    landing.deal("closed", "Pre Sales (1)", status="lost")
    landing.appointment("closed", "2026-07-11", "2026-07-12", "invalid")
    landing.deal("revived", "COE Received", created=OLD_DATE)
    landing.form("revived")
    landing.appointment("revived", "2026-07-11", "2026-07-12", "showed")
    landing.deal("absent", status="won")
    landing.appointment("absent", "2026-07-11", "2026-07-12", None)
    landing.appointment("absent", "2026-06-11", "2026-07-12", "showed")
    landing.deal("wrote_again_later", created=OLD_DATE)
    for day in ("2026-07-10", "2026-08-02"):
        landing.form("wrote_again_later", day)
    landing.deal("other_pipeline", pipeline="L2C-Visa")
    assert run(history_funnel, landing) == [(4, 1, 2, 1, 1)]


def test_opportunity_breakdown(landing):
    for contact_id in ("a", "b", "no_deal"):
        landing.contact(contact_id)
    landing.form("a", source="Referral")
    landing.appointment("a", "2026-07-11", "2026-07-12", "showed")
    landing.deal("a", "Appointment Booked", assigned_to="u_bo")
    landing.deal("a", pipeline="L2C-Skills")
    for stage, owner in (
        ("Appointment Booked", "u_ada"),
        ("Appointment Booked", "u_bo"),
        ("New Lead", "u_bo"),
    ):
        landing.deal("b", stage, assigned_to=owner)

    assert run(opportunity_breakdown, landing) == [
        ("consultant", "Total", 2, 3, 1, 1, 1),
        ("consultant", "ada", 2, 2, 0, 1, 1),
        ("consultant", "bo", 1, 1, 0, 0, 0),
        ("source", "Others", 1, 3, 2, 0, 0),
        ("source", "Referrals", 1, 1, 0, 1, 1),
        ("source", "Total", 2, 4, 2, 1, 1),
    ]


def test_gateway_balance(landing):
    def make_txn(
        txn_id: str,
        description: str | None,
        amount: int,
        created_at="2026-07-31T14:00",
        **fields,
    ):
        created = int(at(created_at).timestamp())
        return {
            "id": txn_id,
            "description": description,
            "amount": amount,
            "created": created,
            **fields,
        }

    landing.page(
        "balance",
        make_txn("e1", "Replaced - x", 1),
        make_txn("e0", "Ada - x", 1, "2026-08-01"),
    )
    landing.page(
        "balance",
        make_txn("e1", " Ms ADA - visa - call", 10_000, fee=300, net=9_700),
        make_txn("e2", "refund for charge (Ms ADA - visa)", -2_500, net=-2_500),
        make_txn("e3", "Cy - call", 100),
        make_txn("e4", "Ada - Wallet top-up", 200),
        make_txn("e5", None, 300),
        make_txn("e6", "Ada", 400),
    )
    day = date(2026, 8, 1)
    assert run(gateway_balance_report, landing) == [
        (day, "Cy", "Sydney", 1, 1, 0, 0),
        (day, "Ms ADA", "Melbourne", 2, 75, 3, 72),
        (day, "Other", "-", 1, 4, 0, 0),
        (day, "Other / CRM", "-", 2, 5, 0, 0),
    ]


def test_compare_uploaded_reports(landing):
    landing.file("wide_report", "Metric,May\nReplaced,1", "a")
    landing.file(
        "wide_report",
        'Metric,May,Jun,Jul\n\nSpend,n/a," $1,000",1500,9\nRate,0%,-2.5%',
        "a",
    )
    landing.file("wide_report", "Period,Leads\r\nMay,8\r\nJun,1e3\r\nJul,+2", "b")
    assert run(exchange.compare_uploaded_reports, landing) == [
        ("a", 1, 2, "Spend", "Jun", 1000, 100),
        ("a", 1, 3, "Spend", "Jul", 1500, 150),
        ("a", 2, 1, "Rate", "May", 0, 0),
        ("a", 2, 2, "Rate", "Jun", -2.5, -2.5),
        ("b", 1, 1, "Leads", "May", 8, 100),
        ("b", 1, 3, "Leads", "Jul", 2, 25),
    ]


def test_external_list_reconciliation(landing):
    lines = [
        " A@example.com ,Ada",
        "a@example.com, ADA",
        "b@example.com",
        "b@example.com,Bo",
        ",Cy",
    ]
    landing.file("outside_list", "\n".join(lines), "list")
    landing.contact("a1", email="a@example.com")
    landing.contact("a2", email="A@EXAMPLE.COM")
    landing.contact("b1", email=" b@example.com")
    landing.deal("a2", "COE Received", created="2026-07-01")
    landing.deal("a2", "Qualifier", created="2026-07-02")
    add_payment(landing, "a2", OLD_DATE, 90, amount_refunded=Decimal(30))
    add_payment(landing, "a1", OLD_DATE, 500)
    assert run(exchange.reconcile_outside_list, landing) == [
        ("list", "a@example.com", "Ada", False, 2, "a2", "Qualifier", 60, True),
        ("list", "b@example.com", "", True, 0, None, None, 0, False),
    ]


def test_external_list_source_attribution(landing, tmp_path, caplog):
    lines = [
        "A@example.com ,Ada",
        " \t",
        "asks-0@example.com",
        ",Bo",
        "old@example.com",
        "a@example.com",
    ]
    landing.file("outside_list", "\n".join(lines), "list")
    landing.contact("a1", email="a@example.com")
    landing.contact("a2", email="A@example.com")
    landing.form("a2", campaign="Spring", referrer="https://instagram.example")
    add_inquirers(landing, "2026-07-10", 1)
    landing.contact("old", "2024-12-01")
    landing.contact("nameless", email="")

    with caplog.at_level(logging.INFO, "funnelhouse"):
        df = exchange.outside_list_sources(
            landing.spark, landing.write(), str(tmp_path / "out")
        )
    paid_lead = ("a@example.com", "a2", "Paid Social", "Paid Leads", "Instagram")
    assert collect_sorted_tuples(df) == [
        ("list", 1, *paid_lead),
        ("list", 2, "asks-0@example.com", "asks-0", "Queries", "Queries", "SMS"),
        ("list", 3, "", None, "Not found", "Not found", None),
        ("list", 4, "old@example.com", None, "Not found", "Not found", None),
        ("list", 5, *paid_lead),
    ]
    lists_df, unmatched_df = (
        landing.spark.read.csv(f"{tmp_path}/out/{subdir}", header=True)
        for subdir in ("lists", "not_found")
    )
    assert len(lists_df.columns) == 15
    assert collect_sorted_tuples(lists_df, "line_no", "email", "owner", "source")[
        0
    ] == ("1", "A@example.com ", "Ada", paid_lead[2])
    assert collect_sorted_tuples(unmatched_df) == [("old@example.com",)]
    assert "2 lines in bucket Paid Leads" in caplog.text


def test_goal_tracking(landing):
    add_leads(landing, "2025-10-10", 9)
    add_inquirers(landing, "2025-10-10", 3)
    landing.contact("client", OLD_DATE)
    landing.appointment("client", "2025-10-11", "2025-10-12")
    landing.deal("client", "COE Received", created="2025-11-03")
    add_leads(landing, "2025-11-10", 2)
    landing.ad_day("Spring", "2025-11-30", "100.00")

    monthly_rows = run(goal_tracking, landing)
    assert len(monthly_rows) == 10
    assert monthly_rows[:4] == [
        (date(2025, 10, 1), 10, 0, 0, 50, 0, 0, None, None, 12),
        (
            date(2025, 11, 1),
            2,
            1,
            152,
            approx(58),
            approx(1 / 58),
            76,
            152,
            approx(116),
            12,
        ),
        (date(2025, 12, 1), 0, 0, 0, approx(67.28), 0, None, None, None, 2),
        (date(2026, 1, 1), 0, 0, 0, approx(78.0448), 0, None, None, None, 1),
    ]


def test_warehouse_audit_reports_exactly_the_injected_errors(landing):
    for contact_id in ("c1", "c1", None):
        landing.contact(contact_id)
    landing.deal("c1", "No such stage", monetary_value=Decimal(-5))
    landing.deal(None)
    landing.appointment("c1", "2026-07-01", "2026-07-02", calendar_id="u_ada")
    landing.appointment("stranger", "2026-07-01", "2026-07-02", id="mended")
    landing.appointment(
        "c1", "2026-07-01", "2026-07-02", id="mended", pulled_at=at("2026-08-04")
    )
    add_payment(landing, "stranger", OLD_DATE, 1, id="", alt_id="p1")

    findings = run(warehouse_audit, landing)
    assert [row[:4] for row in findings if row[3]] == [
        ("crm_appointments", "calendar_unknown", 2, 1),
        ("crm_appointments", "id_repeated", 3, 1),
        ("crm_contacts", "id_missing", 3, 1),
        ("crm_contacts", "id_repeated", 3, 1),
        ("crm_opportunities", "contact_unknown", 2, 1),
        ("crm_opportunities", "stage_unknown", 2, 1),
        ("crm_payments", "contact_unknown", 1, 1),
        ("daily_kpi_rollup", "negative_value", 948, 1),
    ]
    assert {row[4] for row in findings if row[0] == "crm_appointments"} == {
        at("2026-08-04")
    }
