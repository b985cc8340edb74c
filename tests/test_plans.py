"""Tests for the physical plan properties that reports need to scale to large datasets."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from funnelhouse import open_feeds
from funnelhouse.jobs.exchange.requests import ReportRequest, run_report
from funnelhouse.jobs.loading.refresh import load
from funnelhouse.model import catalog, tables
from funnelhouse.plans.registry import REPORTS
from funnelhouse.session import run_concurrently
from funnelhouse.sources.feeds import Feeds
from tests.support.compare import (
    assert_same_rows,
    physical_plan,
    get_shuffle_row_counts,
    find_plan_subtrees,
)
from tests.support.landing import JULY, TODAY
from tests.support.queries import QUERIES

REQUEST = ReportRequest(["custom"], TODAY, JULY)
AUDITED_TWICE = ("crm_contacts", "crm_opportunities", "crm_appointments", "ad_insights")


@pytest.fixture(autouse=True)
def as_on_large_data(configure):
    """Disable automatic broadcast joins and AQE to simulate planning for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def plan_of(spark, messy_dir):
    return lambda name: physical_plan(
        run_report(open_feeds(spark, messy_dir), name, REQUEST)
    )


def get_scanned_tables(plan: str) -> list[str]:
    return re.findall(r"FileScan .*?/(\w+)\.parquet\]", plan)


def test_reports_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    spark, messy_dir, configure
):
    # Disable exchange reuse so that each broadcast subtree lists all of its scans.
    configure({"spark.sql.exchange.reuse": "false"})
    wh = open_feeds(spark, messy_dir)
    reports = run_concurrently(
        spark, lambda name: run_report(wh, name, REQUEST), REPORTS
    )
    for name, plan in zip(REPORTS, map(physical_plan, reports)):
        assert not re.search("Cartesian|NestedLoop|Python", plan), name
        # Only changepoint detection runs outside the JVM, on one short series at a time.
        assert ("Pandas" in plan) == (name == "planning_projection")
        for broadcast in find_plan_subtrees(plan, "BroadcastExchange"):
            is_top_k = "TakeOrderedAndProject" in "".join(broadcast.splitlines()[:4])
            assert is_top_k or set(get_scanned_tables(broadcast)) <= {"crm_catalog"}, (
                name,
                broadcast,
            )


def test_large_catalog_is_not_broadcast(monkeypatch, plan_of):
    monkeypatch.setattr(catalog, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of("conversions_by_office")


def test_versions_are_partially_deduplicated_before_shuffle(plan_of):
    (exchange,) = find_plan_subtrees(plan_of("contact_source_classes"), "Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", exchange)


def test_reads_only_required_columns_and_feeds(plan_of):
    plan = plan_of("contact_source_classes")
    assert get_scanned_tables(plan) == ["crm_contacts"]
    assert "ReadSchema: struct<seq:bigint,id:string,source:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "source_scorecard",
        "executive_kpis",
        "booking_trend_overlay",
        "tier_lead_metrics",
    ],
)
def test_lead_reports_scan_each_crm_feed_once_for_all_periods(plan_of, name):
    feeds = [
        feed
        for feed in get_scanned_tables(plan_of(name))
        if re.match("crm_(?!catalog)", feed)
    ]
    assert len(feeds) == len(set(feeds)) == 6


@pytest.mark.parametrize(
    "name", ["source_scorecard", "executive_kpis", "business_review"]
)
def test_leads_are_aggregated_before_ad_account_join(plan_of, name):
    campaign_exchanges = find_plan_subtrees(
        plan_of(name), "Exchange hashpartitioning(campaign_key"
    )
    (leads_exchange,) = (
        exchange for exchange in campaign_exchanges if "crm_contacts" in exchange
    )
    assert "HashAggregate" in leads_exchange.splitlines()[1]


@pytest.mark.parametrize(
    ("name", "key"), [("lead_detail", "letters"), ("headline_leads", "campaign_key")]
)
def test_campaign_join_does_not_shuffle_leads_with_hot_or_null_key(
    landing, eager_salting, name, key
):
    for n, campaign in enumerate(["Evergreen"] * 40 + [None] * 30 + ["Spring"]):
        landing.contact(f"c{n}")
        landing.form(f"c{n}", source="Referral", campaign=campaign)
    for campaign in ("Evergreen", "Spring"):
        landing.ad_day(campaign, "2026-07-01", "1.00")
    leads = run_report(landing.warehouse(), name, REQUEST)
    assert len(leads.collect()) == 71
    assert get_shuffle_row_counts(leads, key, carrying="contact_id") == [1]
    assert get_scanned_tables(physical_plan(leads)).count("crm_appointments") == 1


@pytest.mark.parametrize(
    ("name", "repeated"),
    [
        ("consultant_matrix", {}),
        # Scanned for two months of spend and for the campaign names at each grain.
        ("regional_lead_scorecard", {"ad_insights": 3}),
        # CRM feeds are scanned as raw rows and as current records; the ad feed once per grain.
        ("warehouse_audit", dict.fromkeys(AUDITED_TWICE, 2)),
    ],
)
def test_report_branches_share_scans(spark, messy_dir, name, repeated):
    scan_counts = Counter(
        get_scanned_tables(physical_plan(QUERIES[name](spark, messy_dir)))
    )
    del scan_counts["crm_catalog"]
    assert {feed: count for feed, count in scan_counts.items() if count > 1} == repeated


@pytest.mark.parametrize(("column", "scans"), [("city", 1), ("email", 2)])
def test_unshared_column_adds_scan_without_changing_results(
    spark, messy_dir, column, scans
):
    def union_branches(wh):
        ids = wh.contacts.where("contact_id > 'c2'").select("contact_id")
        return ids.union(wh.contacts.select(column))

    wh = open_feeds(spark, messy_dir)
    shared_df = union_branches(wh.sharing(contacts="contact_id city"))
    assert len(get_scanned_tables(physical_plan(shared_df))) == scans
    assert_same_rows(
        shared_df.toArrow().to_pylist(), union_branches(wh).toArrow().to_pylist()
    )


def test_timeline_scans_messages_once(spark, messy_dir):
    plan = physical_plan(open_feeds(spark, messy_dir).stage_observations)
    assert get_scanned_tables(plan).count("crm_messages") == 1


def test_period_filter_is_pushed_down_to_ad_feed(plan_of):
    assert "GreaterThanOrEqual(date_start,2026-05-31)" in plan_of("ad_scorecard")


def test_period_filter_is_pushed_down_to_stored_table(spark, messy_dir, store):
    wh = load(Feeds(spark, messy_dir), store, [tables.APPOINTMENTS])
    plan = physical_plan(run_report(wh, "daily_bookings", REQUEST))
    assert "GreaterThanOrEqual(date_added," in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("name", "specs"),
    [
        ("ad_daily_trend", [tables.AD_DAILY]),
        ("web_daily_trend", tables.WEB_REPORTS),
        ("follower_activity", [tables.MESSAGES, tables.OPPORTUNITIES]),
    ],
)
def test_reports_on_stored_tables_prune_month_partitions(
    spark, messy_dir, store, name, specs
):
    wh = load(Feeds(spark, messy_dir), store, [*specs, tables.CATALOG])
    plan = physical_plan(run_report(wh, name, REQUEST))
    scans = [
        scan for scan in find_plan_subtrees(plan, "FileScan") if specs[0].name in scan
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*2026-06-01", scan) for scan in scans
    )
