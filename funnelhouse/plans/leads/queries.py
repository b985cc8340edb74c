"""Predefined lead reports over the feeds in `data_dir`, for the default report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import EXCHANGE_RATE, REPORT_MONTH, TODAY
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.leads import (
    attribution,
    cohort,
    detail,
    ladders,
    regions,
    scorecards,
    signals,
)


def contact_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's signals from forms, conversations, deals, appointments and payments."""
    return signals.contact_signals(open_feeds(spark, data_dir))


def contact_tracking_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's campaign, with flags for ad delivery and social or search origin."""
    return ladders.contact_tracking_evidence(open_feeds(spark, data_dir))


def contact_crm_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer contact sources from touches, bookings, payments, staff input and conversations."""
    return ladders.contact_crm_evidence(open_feeds(spark, data_dir))


def lead_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's leads, counting only appointments booked on or after the lead date."""
    return cohort.lead_cohort(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def lead_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each of the month's leads to a single source."""
    return attribution.lead_attribution(open_feeds(spark, data_dir), REPORT_MONTH)


def headline_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's leads that are counted in scorecards."""
    return attribution.headline_leads(open_feeds(spark, data_dir), REPORT_MONTH)


def lead_detail_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with complete attribution, platform, campaign, deal state and appointment."""
    return detail.lead_detail(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def lead_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and prior period leads and rates by detailed source, platform and campaign."""
    return detail.lead_drilldown(
        open_feeds(spark, data_dir), REPORT_MONTH.with_prior(), TODAY
    )


def inquiry_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inquiries, bookings and shows by conversation channel."""
    return detail.inquiry_channels(open_feeds(spark, data_dir), REPORT_MONTH)


def lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's lead shares by outcome: open, lost, won, without a deal, or booked."""
    return detail.lead_outcomes(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's leads by source, including how many booked, showed, were won or lost."""
    return scorecards.source_scorecard(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def regional_lead_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and prior period leads, conversions and cost by region and source."""
    wh = open_feeds(spark, data_dir)
    return regions.regional_lead_scorecard(
        wh, REPORT_MONTH.with_prior(), TODAY, EXCHANGE_RATE
    )


def lead_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month's regional scorecard leads by source and by booked consultant."""
    return regions.lead_breakdown(
        open_feeds(spark, data_dir), REPORT_MONTH.alone()
    ).drop("tag")


def daily_leads_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily leads for the top six sources, grouping all other sources together."""
    return scorecards.daily_leads_top_sources(open_feeds(spark, data_dir), REPORT_MONTH)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lead, conversion, spend and revenue metrics with the prior period."""
    return scorecards.executive_kpis(
        open_feeds(spark, data_dir), REPORT_MONTH, EXCHANGE_RATE
    )


def executive_kpis_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs using the complete attribution rules for every lead."""
    wh = open_feeds(spark, data_dir).with_complete_attribution()
    return scorecards.executive_kpis(wh, REPORT_MONTH, EXCHANGE_RATE)


def kpi_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notable changes in lead volume, rates and cost, overall and per ad account."""
    return scorecards.kpi_change_flags(
        open_feeds(spark, data_dir), REPORT_MONTH, EXCHANGE_RATE
    )
