"""Predefined import and export jobs over the feeds in `data_dir`.

Exports are written to `out_dir`, which must not already exist. It defaults to a new directory in
shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import LIST_LEADS_PERIOD, REPORT_MONTH, TODAY
from funnelhouse.jobs.exchange import contact_sheet, requests, uploads
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.periods import PRESETS
from funnelhouse.session import new_run_path
from funnelhouse.sources.feeds import LANDED_FILES, Feeds
from funnelhouse.sources.sheets import OUTSIDE_LIST, WIDE_REPORT, get_latest_sheet_lines


def reconcile_outside_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile manually maintained email lists against the CRM and export the results as CSV."""
    wh = open_feeds(spark, data_dir)
    email_lists = get_latest_sheet_lines(wh.landing.read(LANDED_FILES), OUTSIDE_LIST)
    return uploads.export_reconciliation(
        wh, email_lists, out_dir or new_run_path(spark, "lists")
    )


def outside_list_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the email lists as CSV, enriched with each person's source, bucket and platform."""
    wh = open_feeds(spark, data_dir)
    email_lists = get_latest_sheet_lines(wh.landing.read(LANDED_FILES), OUTSIDE_LIST)
    export_dir = out_dir or new_run_path(spark, "list-sources")
    return uploads.export_list_sources(wh, email_lists, LIST_LEADS_PERIOD, export_dir)


def compare_uploaded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot uploaded wide reports by metric and period, indexing each metric to its first value."""
    landed_files = Feeds(spark, data_dir).read(LANDED_FILES)
    return uploads.unpivot_reports(get_latest_sheet_lines(landed_files, WIDE_REPORT))


def export_contact_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every contact with its latest deal and owner as CSV and JSON."""
    export_dir = out_dir or new_run_path(spark, "contacts")
    return contact_sheet.write_contact_sheet(open_feeds(spark, data_dir), export_dir)


def report_request_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export three scorecards as JSON for every period preset and return their headline metrics."""
    request = requests.ReportRequest(PRESETS, TODAY, custom=REPORT_MONTH)
    export_dir = out_dir or new_run_path(spark, "reports")
    return requests.export_headline_metrics(
        open_feeds(spark, data_dir), request, export_dir
    )
