"""Predefined load jobs.

Each job reads the feeds in `data_dir`, writes its tables to `store_dir`, and returns rows read
back from the store. `store_dir` defaults to a new directory under the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from funnelhouse.defaults import CRM_HISTORY, REPORT_MONTH, RUN_CUTOFFS, TODAY
from funnelhouse.functions.numbers import to_money
from funnelhouse.jobs.loading import derived, intake, summaries
from funnelhouse.jobs.loading.refresh import load, refresh
from funnelhouse.jobs.loading.scopes import (
    CatchUpScope,
    DateRangeScope,
    FullRefreshScope,
    IncrementalScope,
    PagedFeedScope,
    LoadScope,
)
from funnelhouse.model import ads, tables
from funnelhouse.model.tables import FeedTable
from funnelhouse.model.warehouse import StoredWarehouse, open_feeds
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.store import Store

# The star schema tables, excluding auxiliary tables.
STAR_SCHEMA = (
    tables.PIPELINES,
    tables.STAGES,
    tables.CALENDARS,
    tables.USERS,
    *tables.get_tables_for_feeds(*feeds.CRM, feeds.AD_INSIGHTS),
    *tables.KNOWN_WEB_REPORTS,
    tables.TIMELINE,
    tables.BRIDGE,
    tables.DAILY_KPIS,
)

PULLED_TABLES = [spec for spec in tables.FEED_TABLES if spec.feed != feeds.LANDED_FILES]

BACKFILL_FEEDS = (
    feeds.CONTACTS,
    feeds.OPPORTUNITIES,
    feeds.APPOINTMENTS,
    feeds.PAYMENTS,
    feeds.SUBMISSIONS,
    feeds.AD_LEADS,
)


def load_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    *specs: FeedTable,
    scope: LoadScope | None = None,
) -> StoredWarehouse:
    """Upsert the given tables from their feeds and return the stored warehouse."""
    return load(Feeds(spark, data_dir), Store.at(spark, store_dir), specs, scope)


def load_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    feed: str,
    *specs: FeedTable,
) -> StoredWarehouse:
    """Load tables from one paginated feed, logging unreadable pages instead of failing."""
    specs = (*specs, tables.UNREADABLE_PAGES)
    return load_tables(spark, data_dir, store_dir, *specs, scope=PagedFeedScope(feed))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the star schema from all landed rows and return each table's row count.

    Failed steps are recorded in the `log_load_failures` table.
    """
    store = Store.at(spark, store_dir)
    refresh(
        Feeds(spark, data_dir), store, FullRefreshScope(), CRM_HISTORY, PULLED_TABLES
    )
    return summaries.count_table_rows(store, STAR_SCHEMA)


def warehouse_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[date] = RUN_CUTOFFS,
) -> DataFrame:
    """Run the scheduled load up to each date in `cutoffs`, then twice with no cutoff.

    Returns the new row count and post-run warehouse metrics for each `run_no`. Each run resumes
    where the previous one ended, so an outage causes no data loss.
    """
    landing = Feeds(spark, data_dir)
    store = Store.at(spark, store_dir)
    pulled_feeds = sorted({spec.feed for spec in PULLED_TABLES} - {feeds.CATALOG})
    run_metrics = [
        summaries.assign_first_seen_run(landing, pulled_feeds, cutoffs).selectExpr(
            "run_no", "true new_rows"
        )
    ]
    for run_no, cutoff in enumerate([*cutoffs, None, None], start=1):
        refresh(landing, store, CatchUpScope(cutoff), CRM_HISTORY, PULLED_TABLES)
        metrics = sum_by_key([], *summaries.get_stored_metrics(store))
        run_metrics.append(metrics.withColumn("run_no", lit(run_no)))
    runs = sum_by_key(["run_no"], *run_metrics)
    return runs.withColumns(
        {name: to_money(name) for name in ("won_value", "ad_spend")}
    )


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the last two days of CRM pulls into a baseline built from all earlier pulls."""
    landing = Feeds(spark, data_dir)
    store = Store.at(spark, store_dir)
    specs = tables.get_tables_for_feeds(*feeds.CRM)
    incremental_scope = IncrementalScope(TODAY)
    load(landing, store, specs, FullRefreshScope(before=incremental_scope.since))
    baseline_batches = summaries.get_latest_batches(store, specs)
    baseline_records = summaries.snapshot_stored_records(store, feeds.CRM)
    load(landing, store, specs, incremental_scope)
    loaded_records = summaries.get_loaded_records(store, feeds.CRM, baseline_batches)
    return summaries.count_merge_outcomes(baseline_records, loaded_records, feeds.CRM)


def warehouse_window_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the CRM and ad-lead feeds for the report month and return the loaded records."""
    store = Store.at(spark, store_dir)
    specs = tables.get_tables_for_feeds(*BACKFILL_FEEDS)
    baseline_batches = summaries.get_latest_batches(store, specs)
    load(Feeds(spark, data_dir), store, specs, DateRangeScope(REPORT_MONTH))
    return summaries.get_loaded_records(store, BACKFILL_FEEDS, baseline_batches)


def load_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the main CRM tables, ad tables and rollup, and return the data quality findings.

    Missing IDs, inconsistent totals, negative values and each feed's last pull are observed during
    the write, so unlike `warehouse_audit` this needs no second scan.
    """
    store = Store.at(spark, store_dir)
    main_tables = (tables.RECORD_TABLES[f][0] for f in feeds.CRM)
    specs = [
        *main_tables,
        *tables.get_tables_for_feeds(feeds.AD_INSIGHTS),
        *tables.TRAFFIC_REPORTS,
    ]
    load(Feeds(spark, data_dir), store, [tables.CATALOG, *specs], FullRefreshScope())
    derived.refresh_daily_kpis(store, CRM_HISTORY)
    return summaries.get_latest_findings(store, [*specs, tables.DAILY_KPIS])


def sync_tags_and_followers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sync the tag and follower link tables with the pulls since the start of the report month."""
    landing = Feeds(spark, data_dir)
    store = Store.at(spark, store_dir)
    specs = (tables.TAGS, tables.FOLLOWERS)
    incremental_scope = IncrementalScope(REPORT_MONTH.since, overlap_days=0)
    load(landing, store, specs, FullRefreshScope(before=incremental_scope.since))
    wh = load(landing, store, specs, incremental_scope)
    tags = wh.tags.selectExpr(
        "'tag' AS link", "contact_id AS parent_id", "tag AS child"
    )
    return tags.union(
        wh.followers.selectExpr("'follower'", "opportunity_id", "follower_id")
    )


def stage_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the timeline table, which holds each contact's stage on each day it changed."""
    table = Store.at(spark, store_dir).table(tables.TIMELINE)
    table.replace(open_feeds(spark, data_dir).stage_observations)
    return table.read()


def ad_lead_bridge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Link the ad network's lead forms to CRM contacts by email, falling back to phone."""
    store = Store.at(spark, store_dir)
    derived.link_ad_leads(open_feeds(spark, data_dir), store)
    return store.table(tables.BRIDGE).read().drop("ad_id", "form_id")


def daily_kpi_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate leads, bookings, deals, spend and traffic by day over the full CRM history."""
    store = Store.at(spark, store_dir)
    derived.write_daily_kpis(open_feeds(spark, data_dir), store, CRM_HISTORY)
    return store.table(tables.DAILY_KPIS).read().drop("refreshed_at")


def load_stages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load pipelines and their stages, with stage order and funnel step."""
    wh = load_tables(spark, data_dir, store_dir, tables.PIPELINES, tables.STAGES)
    stages = wh.table(tables.STAGES).join(wh.table(tables.PIPELINES), "pipeline_id")
    return stages.select(
        "pipeline_id",
        "stage_order",
        "pipeline_name",
        "pipeline_type",
        "is_canonical",
        "stage_id",
        "stage_name",
        "funnel_step",
    )


def load_calendars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load users and calendars, matching each calendar to a consultant by name."""
    wh = load_tables(spark, data_dir, store_dir, tables.CALENDARS, tables.USERS)
    return wh.table(tables.CALENDARS)


def load_contacts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load contacts with first-touch and last-touch attribution and resolved custom fields."""
    return load_tables(spark, data_dir, store_dir, tables.CONTACTS).contacts.select(
        "contact_id",
        "email",
        "phone",
        "city",
        "date_added",
        "first_source",
        "latest_source",
        "first_medium",
        "latest_medium",
        "first_form",
        "latest_form",
        "attribution_campaign",
        "visa_type",
    )


def load_opportunities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load opportunities with stage names, source class and loss reason class."""
    wh = load_tables(spark, data_dir, store_dir, tables.OPPORTUNITIES, tables.CATALOG)
    return wh.deals.select(
        "opportunity_id",
        "contact_id",
        "pipeline_name",
        "stage_name",
        "stage_order",
        "status",
        "monetary_value",
        "source_class",
        "loss_class",
        "country",
        "city",
        "created_at",
        "updated_at",
    )


def load_conversations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load conversations with their channel. Unparseable timestamps are stored as null."""
    return load_tables(
        spark, data_dir, store_dir, tables.CONVERSATIONS
    ).conversations.select(
        "conversation_id", "contact_id", "channel", "last_message_at", "date_added"
    )


def load_stage_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load opportunity stage changes extracted from activity log messages."""
    return load_tables(
        spark, data_dir, store_dir, tables.STAGE_EVENTS
    ).stage_events.drop("seq")


def load_appointments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load appointments with outcome, consultant and amount paid (from whichever field has it)."""
    specs = (tables.APPOINTMENTS, tables.CALENDARS, tables.CATALOG)
    wh = load_tables(spark, data_dir, store_dir, *specs)
    calendars = wh.catalog.small(wh.table(tables.CALENDARS))
    return wh.appointments.join(calendars, "calendar_id", "left").select(
        "appointment_id",
        "contact_id",
        "calendar_id",
        "consultant_id",
        "outcome",
        "start_time",
        "date_added",
        "amount_paid",
    )


def load_payments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load CRM payments keyed by whichever ID is present, so a refund replaces the earlier row."""
    return load_tables(spark, data_dir, store_dir, tables.PAYMENTS).payments.select(
        "transaction_id",
        "contact_id",
        "amount",
        "amount_refunded",
        "currency",
        "status",
        "provider",
        "created_at",
        "fulfilled_at",
    )


def load_submissions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load and union form and survey submissions with name, attribution and normalised page path."""
    wh = load_tables(
        spark, data_dir, store_dir, tables.FORMS, tables.SURVEYS, tables.CATALOG
    )
    return wh.named_submissions.select(
        "submission_id",
        "kind",
        "contact_id",
        "form_id",
        "form_name",
        "submitted_at",
        "session_source",
        "campaign",
        "utm_content",
        "event_source",
        "referrer",
        "page_url",
        "page_path",
    )


def load_ad_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load daily ad metrics, with lead counts from the action lists and each row's result."""
    wh = load_tables(spark, data_dir, store_dir, tables.AD_DAILY, tables.CATALOG)
    return wh.catalog.with_account_label(wh.ad_daily).select(
        "account_id",
        "campaign_id",
        "report_date",
        "country",
        "account_label",
        "campaign_name",
        "spend",
        "impressions",
        "clicks",
        "total_leads",
        "result_event",
        "result_count",
        "result_leads",
    )


def load_ad_windows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load campaign totals per pull window and flag each campaign's latest window."""
    wh = load_tables(spark, data_dir, store_dir, tables.AD_WINDOWS)
    return ads.mark_latest_windows(wh.ad_windows).select(
        "account_id",
        "campaign_id",
        "date_start",
        "date_stop",
        "spend",
        "reach",
        "form_leads",
        "pixel_leads",
        "pixel_custom",
        "messenger_leads",
        "call_leads",
        "total_leads",
        "video_3s",
        "video_thruplay",
        "video_p50",
        "video_p95",
        "is_latest",
    )


def load_web_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load web and search reports with parsed dates, missing labels filled and the latest metrics."""
    return load_tables(
        spark, data_dir, store_dir, *tables.WEB_REPORTS
    ).web_reports.drop("seq")


def load_search_ads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load search ads and combine them with social ads into one daily spend table."""
    wh = load_pages(spark, data_dir, store_dir, "search_ads", tables.SEARCH_ADS)
    table = wh.store.table(tables.AD_SPEND)
    table.replace(
        ads.spend_by_network(open_feeds(spark, data_dir).ad_daily, wh.search_ads)
    )
    return table.read()


def load_gateway_charges(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load payment gateway charges and return the settled ones, net of refunds."""
    wh = load_pages(spark, data_dir, store_dir, "charges", tables.CHARGES)
    return wh.settled_charges.select(
        "charge_id", "contact_id", "amount", "net", "created_date"
    )


def load_gateway_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all gateway balance transactions, with gross, fee and net in currency units."""
    return load_pages(spark, data_dir, store_dir, "balance", tables.LEDGER).ledger.drop(
        "seq"
    )


def unreadable_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the unreadable JSON pages, which yielded no records and should be pulled again."""
    wh = load_tables(spark, data_dir, store_dir, tables.UNREADABLE_PAGES)
    return wh.table(tables.UNREADABLE_PAGES)


def landed_file_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest all landed pages and uploads, and return each file's status and record counts."""
    landed_files = Feeds(spark, data_dir).read(feeds.LANDED_FILES)
    return intake.ingest_files(Store.at(spark, store_dir), landed_files)
