"""Preconfigured advertising reports over the feeds in `data_dir`, for the default report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import EXCHANGE_RATE, REPORT_MONTH
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.ads import accounts, campaigns, delivery, social


def campaign_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad account for each normalised campaign name."""
    return accounts.campaign_accounts(open_feeds(spark, data_dir))


def ad_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, reported leads and cost per lead by account for the current and prior periods."""
    return delivery.ad_scorecard(open_feeds(spark, data_dir), REPORT_MONTH.with_prior())


def ad_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, leads and rates per day and account."""
    return delivery.ad_daily_trend(open_feeds(spark, data_dir), REPORT_MONTH)


def ad_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, results and rates per campaign."""
    return delivery.ad_campaign_metrics(open_feeds(spark, data_dir), REPORT_MONTH)


def ad_lead_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count form, pixel, messenger and call leads per campaign."""
    return delivery.ad_lead_type_mix(open_feeds(spark, data_dir))


def ad_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ad spend report in local currency, with totals."""
    return delivery.ad_spend_report(
        open_feeds(spark, data_dir), REPORT_MONTH, EXCHANGE_RATE
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per lead, booking and click for each campaign."""
    return campaigns.campaign_performance(
        open_feeds(spark, data_dir), REPORT_MONTH, EXCHANGE_RATE
    )


def campaign_crm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM outcomes of each campaign's paid leads."""
    return campaigns.campaign_crm_outcomes(open_feeds(spark, data_dir), REPORT_MONTH)


def campaign_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to kill, optimise, scale or keep each active campaign."""
    return campaigns.campaign_verdicts(open_feeds(spark, data_dir), REPORT_MONTH)


def aligned_social_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CRM's social lead count with the ad network's."""
    return social.aligned_social_leads(
        open_feeds(spark, data_dir), REPORT_MONTH.with_prior()
    )


def cost_per_social_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per lead based on the CRM's paid social deals for the current and prior periods."""
    return social.cost_per_social_deal(
        open_feeds(spark, data_dir), REPORT_MONTH.with_prior()
    )


def returning_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List returning social leads with their previous and latest sources."""
    return social.returning_leads(open_feeds(spark, data_dir), REPORT_MONTH)


def opportunity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's new deals by seven dimensions, for all contacts and for social contacts."""
    return social.opportunity_mix(open_feeds(spark, data_dir), REPORT_MONTH)
