"""Funnel report entry points that read the feeds in `data_dir` for the default report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import PREVIOUS_MONTH, REPORT_MONTH, TODAY
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.funnels import drift, history, milestones, steps, timing


def chained_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that reached each of six steps from lead to confirmed enrolment."""
    return steps.chained_funnel(open_feeds(spark, data_dir), REPORT_MONTH)


def fresh_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent form submitters and pending new leads by step, pipeline and office."""
    return steps.fresh_cohort_funnel(open_feeds(spark, data_dir), REPORT_MONTH)


def fresh_cohort_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fresh-cohort contacts who booked, per office, with campaign and latest deal."""
    return steps.fresh_cohort_bookings(open_feeds(spark, data_dir), REPORT_MONTH)


def rank_funnel_by_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's new deals by stage rank reached, per follower and overall."""
    return steps.rank_funnel_by_follower(open_feeds(spark, data_dir), REPORT_MONTH)


def milestone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's independent milestone flags, age and lifetime payments."""
    return milestones.milestone_flags(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def milestone_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's milestones with its source, owner, office and current deal."""
    return milestones.milestone_detail(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intake totals, booking milestone overlap and post-consultation wait time."""
    return milestones.intake_summary(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def stage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts at each of the six funnel levels shared across pipelines."""
    return milestones.stage_levels(open_feeds(spark, data_dir), REPORT_MONTH)


def history_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead funnel from each contact's full stage history."""
    return history.history_funnel(open_feeds(spark, data_dir), REPORT_MONTH)


def history_funnel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts in the history funnel with their step flags and current state."""
    return history.history_funnel_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def new_lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes for contacts who entered the first sales stage."""
    return history.new_lead_outcomes(open_feeds(spark, data_dir), REPORT_MONTH)


def journey_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's days to booking, attendance and payment."""
    return timing.journey_leads(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def journey_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates and days between lead, booking, attendance and payment."""
    return timing.journey_velocity(open_feeds(spark, data_dir), REPORT_MONTH)


def furthest_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's furthest stage per pipeline."""
    return timing.furthest_stages(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def stage_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lead counts and dwell time by furthest stage."""
    return timing.stage_dwell(open_feeds(spark, data_dir), REPORT_MONTH, TODAY)


def stage_age_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of idle time per stage across all deals."""
    return timing.stage_age_quantiles_approx(open_feeds(spark, data_dir), TODAY)


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that moved from the previous month into the report month."""
    return drift.cohort_drift(
        open_feeds(spark, data_dir), REPORT_MONTH, closed=PREVIOUS_MONTH
    )


def later_lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's leads with activity after that month."""
    return drift.later_lead_activity(open_feeds(spark, data_dir), PREVIOUS_MONTH)
