"""Tests for loading a store: load modes, failures, reruns and derived table maintenance."""

from __future__ import annotations

import logging
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from funnelhouse import open_feeds, open_store
from funnelhouse.defaults import CRM_HISTORY
from funnelhouse.jobs.exchange.requests import ReportRequest, run_report
from funnelhouse.jobs.loading import derived, queries
from funnelhouse.jobs.loading.refresh import LOAD_FAILURES, load, refresh
from funnelhouse.jobs.loading.scopes import (
    CatchUpScope,
    DateRangeScope,
    FullRefreshScope,
    IncrementalScope,
)
from funnelhouse.jobs.upkeep import writeback
from funnelhouse.model import tables
from funnelhouse.operators.observe import QualityObserver
from funnelhouse.session import run_concurrently
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.store import Store, Table, TableNotLoadedError
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    sql_rows,
    collect_sorted_tuples,
)
from tests.support.landing import JULY, TODAY, LandingBuilder, at, small_catalog
from tests.support.messy import build_messy_landing


@pytest.fixture(scope="module")
def loaded(spark, messy_dir, tmp_path_factory) -> Store:
    """Load the messy feeds into a store with a full refresh, then a catch-up run weeks later."""
    landing = Feeds(spark, messy_dir)
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    assert (
        refresh(landing, store, FullRefreshScope(before=date(2026, 7, 15)), CRM_HISTORY)
        == {}
    )
    assert refresh(landing, store, CatchUpScope(), CRM_HISTORY) == {}
    return store


def test_single_month_reads_from_store_match_feeds(spark, messy_dir, loaded):
    store_wh = open_store(spark, loaded.folder)
    feeds_wh = open_feeds(spark, messy_dir)
    assert_same_rows(
        collect_dicts(store_wh.ad_days(JULY)), collect_dicts(feeds_wh.ad_days(JULY))
    )
    assert_same_rows(
        collect_dicts(store_wh.messages_in(JULY)),
        collect_dicts(feeds_wh.messages_in(JULY)),
    )


def test_refresh_without_new_rows_writes_nothing(spark, messy_dir, loaded):
    paths_before = sorted(Path(loaded.folder).glob("*/*"))
    assert refresh(Feeds(spark, messy_dir), loaded, CatchUpScope(), CRM_HISTORY) == {}
    assert sorted(Path(loaded.folder).glob("*/*")) == paths_before


def test_catch_up_loads_only_new_rows_unless_rows_arrive_out_of_order(landing, store):
    def load_and_get_written_ids() -> list[str]:
        load(landing.feeds(), store, [tables.CONTACTS], CatchUpScope())
        return [
            contact_id
            for (contact_id,) in collect_sorted_tuples(
                store.table(tables.CONTACTS).last_write(), "contact_id"
            )
        ]

    landing.contact("early", pulled_at=at("2026-07-01"), seq=10)
    landing.contact("last", pulled_at=at("2026-07-20"), seq=20)
    assert load_and_get_written_ids() == ["early", "last"]
    landing.contact("in_the_gap", pulled_at=at("2026-07-21"), seq=30)
    landing.contact("much_later", pulled_at=at("2026-07-26"), seq=40)
    landing.contact("pulled_long_ago", pulled_at=at("2026-01-01"), seq=50)
    assert load_and_get_written_ids() == ["in_the_gap", "much_later", "pulled_long_ago"]
    landing.contact("overtaken", pulled_at=at("2026-07-24"), seq=35)
    assert load_and_get_written_ids() == ["much_later", "overtaken"]


def test_scheduled_runs_catch_up_after_outage(landing, store):
    first, second, third = (
        at(f"2026-{day}") for day in ("07-29T23:59:59", "07-30", "08-04")
    )
    landing.contact("c1", pulled_at=first)
    deal = landing.deal("c1", monetary_value=Decimal(70), pulled_at=first)
    landing.ad_day("Spring", "2026-07-01", "9.00", pulled_at=first)
    field_data = [{"name": "email", "answers": ["c2@example.com"]}]
    landing.record(feeds.AD_LEADS, field_data=field_data, pulled_at=first)

    landing.pending[feeds.CONTACTS].append(
        landing.contact("c2", "2024-02-01", pulled_at=second)
    )
    landing.contact(None, pulled_at=second)
    landing.deal(
        "c1", id=deal["id"], status="won", monetary_value=Decimal(70), pulled_at=second
    )
    landing.appointment("c1", "2026-07-01", "2026-07-06", "showed", pulled_at=second)

    landing.ad_day("Spring", "2026-07-01", "4.00", pulled_at=third)
    landing.contact("c2", "2023-02-01", email="moved@example.com", pulled_at=third)
    landing.move(deal, "New Lead", "Qualifier", "2026-07-20", pulled_at=third)
    web_report = {
        "site": "s",
        "report": "sessions",
        "report_date": "20260701",
        "sessions": 8,
    }
    landing.add(feeds.WEB_REPORTS, **web_report, pulled_at=third)

    assert collect_sorted_tuples(
        queries.warehouse_scheduled_runs(store.spark, landing.write(), store.folder)
    ) == [
        (1, 4, 1, 1, 0, 1, 0, 1, 0, 0, 0, 9, 0),
        (2, 4, 2, 1, 0, 1, 1, 2, 1, 1, 70, 9, 0),
        (3, 4, 2, 1, 1, 2, 0, 1, 1, 1, 70, 4, 8),
        (4, 0, 2, 1, 1, 2, 0, 1, 1, 1, 70, 4, 8),
    ]
    assert store.table(tables.PAYMENTS).last_batch == 1


def test_incremental_load_matches_full_load(spark, messy_dir, loaded):
    feeds_wh = open_feeds(spark, messy_dir)

    def assert_table_matches(spec) -> None:
        assert_same_rows(
            collect_dicts(loaded.table(spec).read()),
            collect_dicts(feeds_wh.table(spec)),
        )

    run_concurrently(
        spark,
        assert_table_matches,
        [s for s in tables.FEED_TABLES if s is not tables.CATALOG],
    )


@pytest.mark.parametrize(
    ("spec", "statement"),
    [
        (tables.TIMELINE, "stage_timeline"),
        (tables.BRIDGE, "ad_lead_bridge"),
        (tables.DAILY_KPIS, "daily_kpi_rollup"),
    ],
)
def test_derived_tables_match_reference_sql_after_loads(
    messy_dir, loaded, spec, statement
):
    expected = sql_rows(messy_dir, statement)
    assert_same_rows(
        collect_dicts(loaded.table(spec).read().select(*expected[0])), expected
    )


def test_rollup_rows_have_refresh_timestamp(loaded):
    assert (
        loaded.table(tables.DAILY_KPIS).read().filter("refreshed_at IS NULL").count()
        == 0
    )


def test_reports_from_store_match_reports_from_feeds(spark, messy_dir, loaded):
    request = ReportRequest(["custom"], TODAY, JULY)

    def assert_report_matches(name: str) -> None:
        from_store = run_report(open_store(spark, loaded.folder), name, request)
        from_feeds = run_report(open_feeds(spark, messy_dir), name, request)
        assert from_store.dtypes == from_feeds.dtypes
        assert_same_rows(collect_dicts(from_store), collect_dicts(from_feeds))

    names = ["lead_detail", "executive_kpis", "activity_by_stage", "consultant_matrix"]
    run_concurrently(
        spark,
        assert_report_matches,
        [*names, "page_conversion", "opportunity_credit_matrix"],
    )


def test_corrupt_feed_is_reported_without_blocking_other_tables(landing, store):
    landing.contact("c1")
    landing.deal("c1")
    source = landing.feeds()
    # Synthetic test file, intentionally corrupt.
    (Path(source.path(feeds.PAYMENTS)) / "broken.parquet").write_text("not Parquet")

    assert list(refresh(source, store, FullRefreshScope(), JULY)) == [
        tables.PAYMENTS.name
    ]
    assert store.table(tables.TIMELINE).read().count() == 1
    assert store.table(tables.DAILY_KPIS).read().filter("total_leads = 1").count() == 1


def test_failed_initial_load_blocks_downstream_tables_and_reports(landing, store):
    landing.contact("c1")
    source = landing.feeds()
    specs = [tables.CATALOG, tables.CONTACTS, tables.AD_LEADS]
    (file,) = Path(source.path(feeds.CONTACTS)).iterdir()
    original_bytes = file.read_bytes()
    # Synthetic test file, intentionally corrupt.
    file.write_text("not Parquet")

    refresh(source, store, CatchUpScope(), JULY, specs)
    failed = collect_sorted_tuples(store.table(LOAD_FAILURES).read(), "table_name")
    assert {
        (s.name,) for s in (tables.CONTACTS, tables.BRIDGE, tables.DAILY_KPIS)
    } <= set(failed)
    assert store.table(tables.DAILY_KPIS).last_batch == 0
    with pytest.raises(TableNotLoadedError, match="fact_contacts"):
        run_report(
            open_store(store.spark, store.folder),
            "contact_source_classes",
            ReportRequest([], TODAY),
        )

    file.write_bytes(original_bytes)
    assert tables.BRIDGE.name not in refresh(source, store, CatchUpScope(), JULY, specs)
    assert store.table(tables.CONTACTS).read().count() == 1


def test_date_range_load_upserts_only_current_versions_in_range(landing, store):
    landing.contact("outside", "2026-05-01", city="stored")
    load(landing.feeds(), store, [tables.CONTACTS])

    landing.contact("outside", "2026-05-01", city="changed")
    landing.contact("inside", "2026-07-31T23:59:59", city="new")
    landing.contact("moved_out", "2026-07-10")
    landing.contact("moved_out", "2026-08-01")
    source = landing.feeds()
    for _ in range(2):
        wh = load(source, store, [tables.CONTACTS], DateRangeScope(JULY))
        assert collect_sorted_tuples(wh.contacts, "contact_id", "city") == [
            ("inside", "new"),
            ("outside", "stored"),
        ]


def test_unreadable_pages_are_logged(landing, store, caplog):
    landing.file("charges", '{"data": [{"id": "cut off')
    load(landing.feeds(), store, [tables.CHARGES, tables.UNREADABLE_PAGES])
    assert "1 landed pages could not be read" in caplog.text


def test_out_of_range_amount_is_logged_without_failing_load(landing, store, caplog):
    settled = {"status": "succeeded", "paid": True}
    out_of_range_charge = {
        "id": "b",
        "status": "failed",
        "amount": 2**63 - 1,
        "amount_refunded": -(10**13),
    }
    landing.page("charges", {"id": "a", "amount": 250, **settled}, out_of_range_charge)
    wh = load(landing.feeds(), store, [tables.CHARGES])
    assert collect_sorted_tuples(wh.settled_charges, "charge_id", "net") == [
        ("a", Decimal("2.50"))
    ]
    assert "1 charges have an amount out of range" in caplog.text


def test_each_load_records_missing_ids_negative_values_and_freshness(landing, store):
    landing.contact(None, pulled_at=at("2026-08-02"))
    landing.record(feeds.PAYMENTS, id="", alt_id="p1")
    landing.record(feeds.PAYMENTS, id="")
    landing.deal("c1", monetary_value=Decimal(-5))
    violations_df = queries.load_audit(
        store.spark, landing.write(), store.folder
    ).filter("violations > 0")
    assert collect_sorted_tuples(violations_df) == [
        ("agg_daily_kpis", "negative_value", CRM_HISTORY.days, 1, None),
        ("crm_contacts", "id_missing", 1, 1, at("2026-08-02")),
        ("crm_payments", "id_missing", 2, 1, at("2026-08-01")),
    ]

    landing.record(feeds.PAYMENTS, pulled_at=at("2026-08-04"))
    load(landing.feeds(), store, [tables.PAYMENTS], CatchUpScope())
    second_batch_df = store.findings().filter("batch = 2")
    assert collect_sorted_tuples(
        second_batch_df, "checked", "violations", "last_pulled"
    ) == [(1, 0, at("2026-08-04"))]


def test_quality_observer_does_not_rescan_input(spark, store):
    scan_count = spark.sparkContext.accumulator(0)

    def read_partition(_) -> list[tuple]:
        scan_count.add(1)
        return [("a",), (None,), ("a",)]

    raw_df = (
        spark.sparkContext.parallelize([0], 1)
        .mapPartitions(read_partition)
        .toDF("id string")
    )
    observer = QualityObserver("feed", raw_df, [feeds.id_rule(feeds.CONTACTS)])
    store.table(tables.USERS).replace(
        observer.rows.dropna().distinct().toDF("user_id"), (), observer
    )
    assert (
        collect_sorted_tuples(store.findings(), "checked", "violations"),
        scan_count.value,
    ) == ([(3, 1)], 1)


def test_lead_link_is_removed_when_contact_no_longer_matches(landing, store):
    landing.contact("c1")
    for email in ("C1@example.com", "nobody@example.com"):
        landing.record(
            feeds.AD_LEADS, field_data=[{"name": "email", "answers": [email]}]
        )
    assert derived.link_ad_leads(landing.warehouse(), store) == (1, 2)

    landing.contact("c1", email="moved@example.com")
    assert derived.link_ad_leads(landing.warehouse(), store) == (0, 2)
    assert store.table(tables.BRIDGE).read().count() == 0


def test_incremental_update_of_derived_tables_matches_full_rebuild(
    spark, tmp_path, store
):
    specs = [
        tables.CONTACTS,
        tables.OPPORTUNITIES,
        tables.APPOINTMENTS,
        tables.STAGE_EVENTS,
    ]
    full_landing = build_messy_landing(spark, tmp_path / "whole", seed=2)
    batches = [LandingBuilder(spark, tmp_path / f"batch{n}") for n in range(3)]
    rng = random.Random(2)
    for batch in batches:
        batch.pending[feeds.CATALOG] = full_landing.pending[feeds.CATALOG]
    for spec in specs:
        for row in full_landing.pending[spec.feed]:
            rng.choices(batches, weights=(18, 1, 1))[0].pending[spec.feed].append(row)

    for batch in batches:
        load(batch.feeds(), store, [tables.CATALOG, *specs])
        derived.refresh_timeline(store)
        derived.refresh_daily_crm(store, CRM_HISTORY)

    landing_dir = full_landing.write()
    for spec, name in (
        (tables.TIMELINE, "stage_timeline"),
        (tables.DAILY_CRM, "stream_daily_kpis"),
    ):
        table = store.table(spec)
        expected = sql_rows(landing_dir, name)
        assert table.last_batch == 3 and table.superseded_folders() == []
        assert_same_rows(collect_dicts(table.read().select(*expected[0])), expected)


def test_timeline_refresh_is_skipped_until_source_or_stage_name_changes(landing, store):
    landing.deal("c1", "New Lead")
    load(
        landing.feeds(),
        store,
        [tables.CATALOG, tables.OPPORTUNITIES, tables.STAGE_EVENTS],
    )
    timeline = store.table(tables.TIMELINE)
    derived.refresh_timeline(store)
    derived.refresh_timeline(store)
    assert timeline.last_batch == 1

    renamed = small_catalog()[0]
    renamed["stages"][0]["name"] = "Fresh"
    store.table(tables.CATALOG).upsert(
        store.spark.createDataFrame([renamed], tables.CATALOG.schema)
    )
    derived.refresh_timeline(store)
    assert collect_sorted_tuples(timeline.read(), "stage") == [("Fresh",)]


def test_interrupted_source_backfill_resumes_from_checkpoint(
    landing, store, monkeypatch, caplog
):
    landing.contact("c1")
    landing.form("c1", campaign="Spring")
    original_replace = Table.replace

    def fail_on_checkpoint_reset(table: Table, rows, mark=()) -> None:
        if table.spec is writeback.CORRECTIONS_CHECKPOINT and not mark:
            raise InterruptedError
        original_replace(table, rows, mark)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_checkpoint_reset)
        writeback.backfill_sources(landing.warehouse(), store)

    landing.contact("c2")
    landing.form("c2", campaign="Autumn")
    with caplog.at_level(logging.INFO, "funnelhouse"):
        changes = writeback.backfill_sources(landing.warehouse(), store)
    assert collect_sorted_tuples(changes, "contact_id", "new_value") == [
        ("c1", "Spring"),
        ("c2", "Autumn"),
    ]
    assert collect_sorted_tuples(
        store.table(writeback.SOURCE_CORRECTIONS).last_write(), "contact_id"
    ) == [("c2",)]
    assert "2 contacts with action new" in caplog.text


def test_completed_source_backfill_does_not_block_later_runs(landing, store):
    landing.contact("c1")
    for day, campaign in (("2026-07-01", "Spring"), ("2026-07-02", "Autumn")):
        landing.form("c1", day, campaign=campaign)
        changes = writeback.backfill_sources(landing.warehouse(), store)
        assert collect_sorted_tuples(changes, "new_value") == [(campaign,)]


def test_source_sync_lookback_extends_to_previous_sync(landing, store):
    assert writeback.get_sync_period(store, TODAY).since == date(2026, 8, 3)
    writeback.sync_sources(landing.warehouse(), store, JULY)
    assert writeback.get_sync_period(store, TODAY).since == date(2026, 7, 29)


def test_incremental_load_uses_two_day_lookback(landing, store):
    landing.contact("too_early", pulled_at=at("2026-08-02T23:59:59"))
    landing.contact("in_overlap", pulled_at=at("2026-08-03T00:00:00"))
    wh = load(landing.feeds(), store, [tables.CONTACTS], IncrementalScope(TODAY))
    assert collect_sorted_tuples(wh.contact_ids) == [("in_overlap",)]
