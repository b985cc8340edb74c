"""Tests for PeriodTable, which joins any number of periods through a day-to-period index."""

from __future__ import annotations

import inspect
import random
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from funnelhouse import Period, open_feeds, plain_sql
from funnelhouse.jobs.exchange.requests import ReportRequest, run_report
from funnelhouse.operators import periods as periods_module
from funnelhouse.operators.periods import (
    PeriodTable,
    build_date_spine,
    tag_periods,
    tag_periods_and_overall,
)
from funnelhouse.plans.ads.delivery import ad_scorecard
from funnelhouse.plans.ads.social import aligned_social_leads
from funnelhouse.plans.leads.cohort import build_cohorts
from funnelhouse.plans.registry import REPORTS
from funnelhouse.plans.reviews.periodic import period_figures, period_lead_metrics
from funnelhouse.session import run_concurrently
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.landing import JULY, JUNE, TODAY

PERIODS_SCHEMA = "tag string, since date, until date"


@pytest.mark.parametrize("broadcast_days", [0, 10_000])
def test_tag_periods_matches_brute_force_range_join(spark, monkeypatch, broadcast_days):
    monkeypatch.setattr(periods_module, "MAX_BROADCAST_DAYS", broadcast_days)
    rng = random.Random(7)
    days = [JUNE.since + timedelta(rng.randrange(70)) for _ in range(300)]
    periods = [
        (f"p{n}", day, day + timedelta(n % 9)) for n, day in enumerate(days[:40])
    ]
    table = PeriodTable.of(
        spark, spark.createDataFrame(periods + periods[:3], PERIODS_SCHEMA)
    )
    df = spark.createDataFrame(enumerate([*days, None]), "id int, day date")

    assert collect_sorted_tuples(
        tag_periods(df, "day", table), "id", "tag", "since", "until"
    ) == sorted(
        (n, *period)
        for n, day in enumerate(days)
        for period in periods
        if period[1] <= day <= period[2]
    )


@pytest.mark.parametrize(
    "faulty",
    [("a", JULY.since, JULY.since), ("b", JULY.until, JULY.since), ("b", None, TODAY)],
)
def test_rejects_duplicate_tag_or_invalid_range(spark, faulty):
    df = spark.createDataFrame([("a", JULY.since, JULY.until), faulty], PERIODS_SCHEMA)
    with pytest.raises(ValueError, match="1 periods"):
        PeriodTable.of(spark, df)


def test_empty_period_table_returns_no_rows(spark):
    df = build_date_spine(spark, Period.ending(TODAY, 20_000), "day")
    for empty_periods in ([], spark.createDataFrame([], PERIODS_SCHEMA)):
        assert tag_periods(df, "day", PeriodTable.of(spark, empty_periods)).count() == 0


def test_tag_periods_and_overall_adds_one_overall_row_per_input_row(spark):
    period_dict = {"July": JULY, "both": Period.covering([JUNE, JULY])}
    days = [JULY.since, JUNE.until, TODAY, None]
    df = spark.createDataFrame(enumerate(days), "id int, day date")
    for periods in (period_dict, PeriodTable.of(spark, period_dict)):
        assert collect_sorted_tuples(
            tag_periods_and_overall(df, "day", periods), "id", "tag"
        ) == [
            (0, "July"),
            (0, "both"),
            (0, None),
            (1, "both"),
            (1, None),
            (2, None),
            (3, None),
        ]


def test_with_prior_adds_prior_for_each_period(spark):
    table = PeriodTable.of(
        spark, {"July": JULY, "today": Period(TODAY, TODAY)}
    ).with_prior()
    assert collect_sorted_tuples(table.rows) == [
        ("July/current", JULY.since, JULY.until),
        ("July/prior", date(2026, 5, 31), JUNE.until),
        ("today/current", TODAY, TODAY),
        ("today/prior", date(2026, 8, 4), date(2026, 8, 4)),
    ]
    assert (table.span, table.days) == (Period(date(2026, 5, 31), TODAY), 64)


def test_period_results_are_unchanged_when_batched_with_400_others(spark, messy_dir):
    weeks = {f"{n}/week": Period.ending(TODAY - timedelta(n), 7) for n in range(400)}
    calendar = PeriodTable.of(spark, {**weeks, "custom": JULY})
    requests = [
        ReportRequest([], TODAY, calendar=calendar),
        ReportRequest(["custom"], TODAY, JULY),
    ]
    wh = open_feeds(spark, messy_dir)

    def assert_report_matches(name: str) -> None:
        batched_df, single_df = (run_report(wh, name, request) for request in requests)
        july_rows = [
            row for row in collect_dicts(batched_df) if row["preset"] not in weeks
        ]
        assert july_rows, name
        assert_same_rows(july_rows, collect_dicts(single_df))

    names = [
        name
        for name in REPORTS
        if "periods" in inspect.signature(REPORTS[name]).parameters
    ]
    assert {
        "regional_lead_scorecard",
        "lead_breakdown",
        "executive_cards_by_region",
    } < set(names)
    run_concurrently(spark, assert_report_matches, names)


def test_deal_is_new_in_creation_period_and_returning_only_in_later_periods(landing):
    landing.contact(
        "c1", "2026-07-01", attributions=[{"utm_session_source": "Paid Social"}]
    )
    landing.contact(
        "c2", "2026-07-03", attributions=[{"utm_session_source": "Paid Social"}]
    )
    for created in ("2026-07-02", "2026-07-02", "2026-07-04"):
        landing.deal("c1", created=created)
    landing.deal("c1", created_at=None)
    for submitted in ("2026-07-01", "2026-07-02", "2026-07-04", "2026-07-05"):
        landing.form("c1", submitted)
    days = PeriodTable.of(
        landing.spark, Period.ending(date(2026, 7, 5), 5).split("day")
    )
    aligned = aligned_social_leads(landing.warehouse(), days)
    counts = collect_sorted_tuples(
        aligned, "tag", "opps_in_range", "returning_opps", "contacts_no_opp"
    )
    assert [row[1:] for row in counts] == [
        (0, 0, 0),
        (2, 0, 0),
        (0, 0, 1),
        (1, 2, 0),
        (0, 3, 0),
    ]


def test_period_table_and_dict_produce_same_cohorts_and_totals(spark, messy_dir):
    wh = open_feeds(spark, messy_dir)
    period_dict = {"June": JUNE, "July's": JULY, "week": Period.ending(TODAY, 7)}
    table = PeriodTable.of(spark, period_dict)
    columns = ("tag", "contact_id", "lead_date", "is_revived", "booked_date", "showed")
    assert (
        collect_sorted_tuples(build_cohorts(wh, table), *columns)
        == collect_sorted_tuples(build_cohorts(wh, period_dict), *columns)
        != []
    )
    assert collect_sorted_tuples(ad_scorecard(wh, table)) == collect_sorted_tuples(
        ad_scorecard(wh, period_dict)
    )


def test_400_daily_periods_match_per_day_sql_with_constant_plan_size(spark, messy_dir):
    wh = open_feeds(spark, messy_dir)
    days = Period.ending(JULY.until, 400).split("day")
    all_days_df = period_lead_metrics(wh, days)
    two_days_df = period_lead_metrics(wh, days[:2])
    plan_sizes = [
        len(re.sub(r"\d+", "", physical_plan(report)))
        for report in (all_days_df, two_days_df)
    ]
    assert plan_sizes[0] == pytest.approx(plan_sizes[1], rel=0.01)

    per_day_sql = plain_sql.statement("trailing_lead_metrics").replace(
        "day::DATE - 6", "day::DATE"
    )
    expected = run_sql(messy_dir, per_day_sql.replace("2025-10-01", str(days[0].since)))
    assert len(expected) == 400
    assert_same_rows(collect_dicts(all_days_df), expected.to_pylist())


def test_contact_is_counted_in_each_period_it_enters_funnel(landing):
    landing.contact("c1", "2026-06-30T14:00:00")
    landing.form("c1", "2026-07-02", source="Referral")
    landing.form("c1", "2026-07-03", source="Paid Social")
    landing.appointment("c1", "2026-07-05", "2026-07-09", "showed")
    landing.appointment("c1", "2026-07-06", "2026-07-10")
    wh = landing.warehouse()
    week = Period(date(2026, 6, 30), date(2026, 7, 6))
    days = build_date_spine(wh.spark, week, "since").selectExpr(
        "since", "since AS until"
    )
    metrics = collect_sorted_tuples(
        period_figures(wh, days, Decimal(1)), "since", "leads", "booked", "showed"
    )
    assert [(day.day, *counts) for day, *counts in metrics] == [
        (30, 0, 0, 0),
        (1, 1, 1, 0),
        (2, 0, 0, 0),
        (3, 1, 1, 0),
        (4, 0, 0, 0),
        (5, 1, 1, 1),
        (6, 1, 1, 0),
    ]
