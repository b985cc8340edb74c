"""Predefined staff queries over the feeds in `data_dir`, for the default report month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.defaults import CAPACITY_WEEKS, REPORT_MONTH, TODAY
from funnelhouse.model.warehouse import open_feeds
from funnelhouse.plans.staff import activity, consultants, credit, meetings


def appointment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday meetings by status and sum the amount paid, per calendar and day."""
    return meetings.appointment_stats(open_feeds(spark, data_dir), REPORT_MONTH)


def appointment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday meeting with its contact and that contact's latest source."""
    return meetings.appointment_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and shows by booking date."""
    return meetings.daily_bookings(open_feeds(spark, data_dir), REPORT_MONTH)


def weekly_booking_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online and on-site bookings per consultant and week, over all history."""
    return meetings.weekly_booking_modes(open_feeds(spark, data_dir))


def slot_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid and organic bookings to capacity, per Saturday-to-Friday week."""
    return meetings.slot_utilisation(open_feeds(spark, data_dir), CAPACITY_WEEKS)


def consultant_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultant's show rate for the report month, including weekends."""
    return consultants.consultant_show_rates(open_feeds(spark, data_dir), REPORT_MONTH)


def show_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each consultant's 90-day show rate to the 75th percentile."""
    return consultants.show_rate_benchmark(open_feeds(spark, data_dir), TODAY)


def consultant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank consultants by show rate and slot utilisation."""
    return consultants.consultant_matrix(
        open_feeds(spark, data_dir), REPORT_MONTH, TODAY
    )


def weekly_consultation_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee-charging consultants' meetings and gateway revenue per Saturday-to-Friday week."""
    return consultants.consultation_takings(open_feeds(spark, data_dir), CAPACITY_WEEKS)


def calendar_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and CRM payments for the contacts with meetings on each calendar."""
    return consultants.calendar_results(open_feeds(spark, data_dir), REPORT_MONTH)


def follower_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deals each staff member worked on, by stage and status."""
    return activity.follower_activity(open_feeds(spark, data_dir), REPORT_MONTH)


def follower_activity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal with staff activity and the users who worked on it."""
    return activity.follower_activity_detail(open_feeds(spark, data_dir), REPORT_MONTH)


def staged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outreach per user, contact and day, with the contact's stage as of that day."""
    return activity.staged_activity(open_feeds(spark, data_dir), REPORT_MONTH)


def activity_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts each staff member messaged, by their stage as of the outreach date."""
    return activity.activity_by_stage(open_feeds(spark, data_dir), REPORT_MONTH)


def staff_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contacts reached per staff member and month, over all history."""
    return activity.staff_reach_approx(open_feeds(spark, data_dir))


def opportunity_credit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new deals credited to each sales team member, pivoted by stage."""
    return credit.opportunity_credit_matrix(open_feeds(spark, data_dir), REPORT_MONTH)


def opportunity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new contacts' first and duplicate deals by source and by consultant."""
    return credit.opportunity_breakdown(open_feeds(spark, data_dir), REPORT_MONTH)


def pipeline_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contacts with deals created in the report month, by pipeline and status."""
    return credit.pipeline_status_matrix(open_feeds(spark, data_dir), REPORT_MONTH)
