"""Contact report entry points that read the feeds in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import REPORT_MONTH
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.contacts import duplicates, intake, sources


def contact_source_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contact's free-text source into one of seven classes."""
    return sources.contact_source_classes(open_feeds(spark, data_dir))


def contact_latest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific recent source for each contact."""
    return sources.contact_latest_source(open_feeds(spark, data_dir))


def contact_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's highest-priority conversation channel."""
    return sources.contact_channels(open_feeds(spark, data_dir))


def latest_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTM tracking fields from each contact's latest form submission."""
    return sources.latest_utm(open_feeds(spark, data_dir))


def lead_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's acquisition platform."""
    return sources.lead_platform(open_feeds(spark, data_dir))


def new_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report month's new contacts by source class, region and visa interest."""
    return intake.new_contact_profile(open_feeds(spark, data_dir), REPORT_MONTH)


def new_contact_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per new contact in the report month."""
    return intake.new_contact_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def unified_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the report month's created and revived leads to marketing source buckets."""
    return intake.unified_leads(open_feeds(spark, data_dir), REPORT_MONTH)


def duplicate_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deals per contact and per email address."""
    return duplicates.duplicate_opportunities(open_feeds(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts by shared email addresses and phone numbers."""
    return duplicates.contact_identity_clusters(open_feeds(spark, data_dir))
