"""Tests for business rules and report options, using small hand-written datasets."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from funnelhouse import open_feeds
from funnelhouse.functions.classes import REGIONS
from funnelhouse.model.ads import MESSENGER_LEAD
from funnelhouse.model.regional import RegionalWarehouse
from funnelhouse.plans.ads import campaigns, delivery
from funnelhouse.plans.funnels import history, steps
from funnelhouse.plans.leads.scorecards import source_scorecard
from funnelhouse.plans.revenue import gateway
from funnelhouse.plans.revenue.conversions import (
    conversions_by_office,
    enrolment_detail,
)
from funnelhouse.plans.reviews import cards, periodic
from funnelhouse.plans.staff import activity, consultants
from funnelhouse.session import run_concurrently
from funnelhouse.sources import feeds
from tests.support.compare import sql_rows, collect_sorted_tuples
from tests.support.landing import JULY, JUNE, TODAY, at


def charge(charge_id: str, contact_id: str, day: str) -> dict:
    payment_fields = {
        "status": "succeeded",
        "paid": True,
        "amount": 11000,
        "amount_refunded": 1000,
    }
    return {"id": charge_id, "created": int(at(day).timestamp()), **payment_fields} | {
        "metadata": {"contactId": contact_id}
    }


def test_paid_consultations_sum_instalments_and_exclude_follow_up_charges(landing):
    landing.appointment("c1", booked="2026-07-01", held="2026-07-06")
    landing.appointment("c1", booked="2026-07-11", held="2026-07-13", title="Follow-Up")
    days = ("2026-06-20", "2026-07-06", "2026-07-07")
    landing.page("charges", *(charge(day, "c1", day) for day in days))
    paid_df = gateway.paid_consultations(landing.warehouse(), JULY)
    assert collect_sorted_tuples(paid_df, "meeting_date", "charges", "net") == [
        (date(2026, 7, 6), 2, Decimal(200))
    ]


def test_activity_is_attributed_to_stage_as_of_activity_date(landing):
    deal = landing.deal("c1", "Booking Link Shared", created="2026-07-05")
    landing.deal("c1", pipeline="L2C-Skills", created="2026-07-25")
    landing.move(deal, "New Lead", "Non Responders", "2026-07-10T01:00")
    landing.move(deal, "Non Responders", "Booking Link Shared", "2026-07-10T02:00")
    for day in ("04", "05", "09", "10", "20"):
        landing.record(
            feeds.MESSAGES,
            contact_id="c1",
            user_id="u",
            date_added=at(f"2026-07-{day}"),
        )
    wh = landing.warehouse()

    labels = [
        label
        for _, label in collect_sorted_tuples(
            activity.staged_activity(wh, JULY), "day", "stage_label"
        )
    ]
    assert labels == ["Later Stage", *["New Lead"] * 2, *["Booking Link Shared"] * 2]
    assert activity.activity_by_stage(wh, JULY, pipelines=["L2C-Skills"]).count() == 0


def test_ad_result_can_be_non_lead_event(landing):
    counts = {
        "lead": "0",
        "offsite_conversion.fb_pixel_custom": "3",
        "offsite_conversion.view": "9",
    }
    actions = [{"action_type": kind, "value": value} for kind, value in counts.items()]
    landing.ad_day("Spring", "2026-07-01", "1.00", actions=actions)
    columns = ("total_leads", "result_event", "result_count", "result_leads")
    assert collect_sorted_tuples(landing.warehouse().ad_daily, *columns) == [
        (3, "offsite_conversion.view", 9, 0)
    ]


def test_ad_spend_report_applies_given_exchange_rate(landing):
    landing.ad_day("Spring", "2026-07-01", "10.01")
    report_df = delivery.ad_spend_report(landing.warehouse(), JULY, Decimal("0.75"))
    assert collect_sorted_tuples(report_df.filter("level = 'total'"), "spend") == [
        (Decimal("7.5075"),)
    ]


@pytest.mark.parametrize(
    ("targets", "verdict"),
    [
        (campaigns.CampaignTargets(), "Keep"),
        (campaigns.CampaignTargets(cost_per_booking=199.99), "Optimize"),
        (campaigns.CampaignTargets(booking_rate=0.21), "Optimize"),
        (campaigns.CampaignTargets(cost_per_lead=27), "Scale"),
    ],
)
def test_campaign_verdict_at_target_boundaries(landing, targets, verdict):
    lead_actions = [{"action_type": "lead", "value": "10"}]
    landing.ad_day(
        "Spring", "2026-07-01", "200.00", impressions="1", actions=lead_actions
    )
    for n in range(5):
        landing.contact(
            f"c{n}",
            source="Meta",
            custom_fields=[{"id": "x_3", "value": "Spring -- A"}],
        )
    landing.deal("c0", "Appointment Booked")
    verdicts_df = campaigns.campaign_verdicts(landing.warehouse(), JULY, targets)
    assert collect_sorted_tuples(verdicts_df, "verdict") == [(verdict,)]


@pytest.mark.parametrize(("strict", "reached"), [(False, [1, 2, 6]), (True, [1, 2])])
def test_strict_funnel_requires_all_previous_steps(landing, strict, reached):
    landing.contact("c1")
    landing.deal("c1", "COE Received")
    funnel_df = steps.chained_funnel(landing.warehouse(), JULY, strict)
    assert [step for step, _ in collect_sorted_tuples(funnel_df)] == reached


def test_show_rate_benchmark_is_interpolated_upper_quartile(landing):
    for calendar, shows in (("k_ada", 1), ("k_bo", 4)):
        for n in range(5):
            status = "showed" if n < shows else "noshow"
            landing.appointment(
                "c1", "2026-07-01", "2026-07-06", status, calendar_id=calendar
            )
    rates_df = consultants.show_rate_benchmark(landing.warehouse(), TODAY)
    upper_quartile = pytest.approx(0.65)
    assert collect_sorted_tuples(rates_df, "show_rate", "benchmark") == [
        (0.2, upper_quartile),
        (0.8, upper_quartile),
    ]


def test_contact_counts_in_each_period_but_is_deduplicated_in_review(landing):
    landing.contact("c1", "2026-06-05", source="Homepage")
    landing.form("c1", "2026-07-05")
    wh = landing.warehouse()
    both_months = JUNE.covering([JUNE, JULY])

    assert (
        collect_sorted_tuples(
            periodic.period_lead_metrics(wh, [JUNE, JULY, both_months]), "leads"
        )
        == [(1,)] * 3
    )
    assert periodic.period_lead_metrics(wh, []).count() == 0
    review_df = periodic.business_review(wh, both_months, Decimal(1), grain="month")
    assert collect_sorted_tuples(review_df, "month_start", "leads") == [(JUNE.since, 1)]


@pytest.mark.parametrize("region", REGIONS[:3])
def test_regional_warehouse_filters_contacts_and_ads_by_region(
    spark, messy_dir, region
):
    wh = RegionalWarehouse(open_feeds(spark, messy_dir), region)

    columns = ("tag", "leads", "booked", "resolved")
    totals_df = cards.executive_cards_by_region(wh, JULY.with_prior(), TODAY).filter(
        "region = 'All'"
    )
    expected = [
        r
        for r in sql_rows(messy_dir, "executive_cards_by_region")
        if r["region"] == region
    ]
    assert collect_sorted_tuples(totals_df, *columns) == sorted(
        tuple(row[name] for name in columns) for row in expected
    )

    spend_df = delivery.ad_scorecard(wh, JULY.with_prior()).filter(
        "account_label = 'All'"
    )
    expected = [
        r for r in sql_rows(messy_dir, "ad_scorecard") if r["account_label"] == region
    ]
    assert collect_sorted_tuples(spend_df, "tag", "spend") == sorted(
        (row["tag"], row["spend"]) for row in expected
    )


def test_regional_metrics_sum_to_overall_totals(spark, sample_dir):
    def collect_metrics(wh) -> Counter:
        rows = collect_sorted_tuples(
            source_scorecard(wh, JULY, TODAY),
            "source_group",
            "leads",
            "booked",
            "showed",
        )
        return Counter(
            {(row[0], index): row[index] for row in rows for index in (1, 2, 3)}
        )

    unfiltered_wh = open_feeds(spark, sample_dir)
    warehouses = [
        unfiltered_wh,
        *(RegionalWarehouse(unfiltered_wh, region) for region in REGIONS),
    ]
    overall, *regional = run_concurrently(spark, collect_metrics, warehouses)
    assert sum(regional, Counter()) == overall and overall["Paid Leads", 1]


def test_detail_row_counts_match_summary_totals(spark, messy_dir):
    wh = open_feeds(spark, messy_dir)
    offices_df = steps.fresh_cohort_funnel(wh, JULY).filter("section = 'office'")
    for detail_df, summary_df, metric in [
        (
            history.history_funnel_detail(wh, JULY),
            history.history_funnel(wh, JULY),
            "leads",
        ),
        (enrolment_detail(wh, JULY), conversions_by_office(wh, JULY), "conversions"),
        (steps.fresh_cohort_bookings(wh, JULY), offices_df, "contacts"),
    ]:
        assert (
            detail_df.count()
            == sum(count for (count,) in collect_sorted_tuples(summary_df, metric))
            > 0
        )


def test_lead_type_mix_includes_messenger_only_campaigns(landing):
    for name, actions in (
        ("Chat", [{"action_type": MESSENGER_LEAD, "value": "2"}]),
        ("Idle", []),
    ):
        landing.ad_day(
            name, "2026-07-01", "1.00", grain="window", date_stop=TODAY, actions=actions
        )
    mix_df = delivery.ad_lead_type_mix(landing.warehouse())
    assert collect_sorted_tuples(
        mix_df, "campaign_name", "messenger_leads", "total_leads"
    ) == [("Chat", 2, 0)]
