"""Predefined streaming loads.

Each streams the feeds in `data_dir` into `store_dir` in several micro-batches, and returns the
stored rows once all input is processed. `store_dir` defaults to a new shared directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from funnelhouse.defaults import CRM_HISTORY
from funnelhouse.functions.numbers import zero_if_null
from funnelhouse.jobs.loading import derived
from funnelhouse.jobs.loading.refresh import load
from funnelhouse.jobs.loading.scopes import LookbackScope
from funnelhouse.model import tables
from funnelhouse.model.warehouse import StoredWarehouse
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.store import Store
from funnelhouse.streaming.ingest import StreamingIngest
from funnelhouse.streaming.replay import replay

DEFAULT_LOOKBACK = LookbackScope()


def stream_opportunity_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert opportunities and their followers from a stream of overlapping extracts."""
    store = Store.at(spark, store_dir)
    replay(
        Feeds(spark, data_dir),
        StreamingIngest(store, tables.get_tables_for_feeds(feeds.OPPORTUNITIES)),
    )
    wh = StoredWarehouse(store)
    follower_counts_df = wh.followers.groupBy("opportunity_id").count()
    return wh.opportunities.join(follower_counts_df, "opportunity_id", "left").select(
        "opportunity_id",
        "seq",
        "contact_id",
        "stage_id",
        "status",
        "monetary_value",
        "updated_at",
        zero_if_null("count").alias("followers"),
    )


def stream_message_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the message feed into the message and stage event tables."""
    store = Store.at(spark, store_dir)
    replay(
        Feeds(spark, data_dir),
        StreamingIngest(store, tables.get_tables_for_feeds(feeds.MESSAGES)),
    )
    wh = StoredWarehouse(store)
    events_df = wh.stage_events.select("event_id")
    return wh.messages.join(events_df, expr("message_id = event_id"), "left").select(
        "message_id",
        "conversation_id",
        "contact_id",
        "user_id",
        "message_type",
        "direction",
        "date_added",
        isnotnull("event_id").alias("is_stage_event"),
    )


def stream_ad_restatements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lookback: LookbackScope = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Apply late-arriving corrections to daily ad metrics within the lookback window."""
    store = Store.at(spark, store_dir)
    replay(Feeds(spark, data_dir), StreamingIngest(store, [tables.AD_DAILY], lookback))
    return StoredWarehouse(store).ad_daily.select(
        "account_id",
        "campaign_id",
        "report_date",
        "country",
        "seq",
        "spend",
        "impressions",
        "clicks",
    )


def stream_web_restatements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lookback: LookbackScope = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Apply web and search corrections, each with its own lookback, and return daily totals."""
    store = Store.at(spark, store_dir)
    replay(Feeds(spark, data_dir), StreamingIngest(store, tables.WEB_REPORTS, lookback))
    keys = ["report", "dimension_name", "report_date"]
    metrics_df = StoredWarehouse(store).web_reports.selectExpr(
        *keys,
        "true AS stored_rows",
        "sessions",
        "page_views",
        "event_count",
        "click_count AS clicks",
        "impressions",
    )
    return sum_by_key(keys, metrics_df)


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream contacts, opportunities and appointments into daily KPIs that match a full rebuild."""
    landing = Feeds(spark, data_dir)
    store = Store.at(spark, store_dir)
    load(landing, store, [tables.CATALOG])
    specs = [tables.CONTACTS, tables.OPPORTUNITIES, tables.APPOINTMENTS]
    refresh_kpis = partial(derived.refresh_daily_crm, period=CRM_HISTORY)
    replay(landing, StreamingIngest(store, specs, after_batch=[refresh_kpis]))
    kpis_df = store.table(tables.DAILY_CRM).read()
    return kpis_df.select(
        "kpi_date",
        "total_leads",
        "bookings",
        "shows",
        "no_shows",
        "new_opportunities",
        "won_opportunities",
        "value_added",
    )


def stream_stage_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream messages and opportunities into a stage timeline that matches a full rebuild."""
    landing = Feeds(spark, data_dir)
    store = Store.at(spark, store_dir)
    load(landing, store, [tables.CATALOG])
    specs = [tables.STAGE_EVENTS, tables.OPPORTUNITIES]
    replay(
        landing, StreamingIngest(store, specs, after_batch=[derived.refresh_timeline])
    )
    return StoredWarehouse(store).stage_observations
