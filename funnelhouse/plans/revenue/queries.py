"""Entry points for the report month's conversion and revenue reports over feeds in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import REPORT_MONTH
from funnelhouse.jobs.loading.queries import load_pages
from funnelhouse.model import tables
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.revenue import conversions, gateway, origins, payments


def contact_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment and visa conversions, dated by when the deal entered its converted state."""
    return conversions.contact_conversions(open_feeds(spark, data_dir), REPORT_MONTH)


def conversion_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion with its source, campaign or form, and latest appointment calendar."""
    return origins.conversion_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def conversions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions by the contact's lead source."""
    return origins.conversions_by_source(open_feeds(spark, data_dir), REPORT_MONTH)


def conversions_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments, attributing each to a single office and owner."""
    return conversions.conversions_by_office(open_feeds(spark, data_dir), REPORT_MONTH)


def enrolment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolling contacts with their owner, office and stage."""
    return conversions.enrolment_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def enrolments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments from the month's new deals by owner office, falling back to contact city."""
    return conversions.enrolments_by_region(open_feeds(spark, data_dir), REPORT_MONTH)


def revenue_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's net revenue, last payment date and source."""
    return payments.revenue_by_payer(open_feeds(spark, data_dir), REPORT_MONTH)


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue by the payer's lead source."""
    return payments.revenue_by_source(open_feeds(spark, data_dir), REPORT_MONTH)


def revenue_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue by the payer's campaign as stored in the CRM."""
    return payments.revenue_by_campaign(open_feeds(spark, data_dir), REPORT_MONTH)


def revenue_by_service_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue by the payer's service line and region."""
    return payments.revenue_by_service_region(open_feeds(spark, data_dir), REPORT_MONTH)


def paid_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match gateway charges to the consultations they paid for."""
    return gateway.paid_consultations(open_feeds(spark, data_dir), REPORT_MONTH)


def gateway_balance_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the gateway ledger, then sum gross, fees and net per day and consultant."""
    wh = load_pages(
        spark, data_dir, store_dir, "balance", tables.LEDGER, tables.CATALOG
    )
    return gateway.gateway_balance_report(wh, REPORT_MONTH)
