"""Entry points for maintenance jobs over the feeds in `data_dir`.

Jobs that write output use `store_dir`, or a new shared directory if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import CRM_HISTORY, REPORT_MONTH, TODAY
from funnelhouse.jobs.upkeep import audit, refetch, writeback
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.sources.store import Store


def latest_source_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage latest-source updates for the report month's form submitters and their deals."""
    wh = open_feeds(spark, data_dir)
    return writeback.sync_sources(wh, Store.at(spark, store_dir), REPORT_MONTH)


def latest_source_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage source label corrections for all contacts. Reuse the same `store_dir` to resume."""
    return writeback.backfill_sources(
        open_feeds(spark, data_dir), Store.at(spark, store_dir)
    )


def missing_contact_refetch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the refetch list: contacts that are missing or have stage changes not yet pulled."""
    wh = open_feeds(spark, data_dir)
    return refetch.write_refetch_list(wh, Store.at(spark, store_dir), TODAY)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, referential integrity and reconciliation violations, plus feed freshness."""
    wh = open_feeds(spark, data_dir)
    return audit.audit(wh.landing, wh, CRM_HISTORY)
