"""Registry for looking up reports by name, e.g. from user input or a request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelhouse.plans.ads import accounts, campaigns, delivery, social
from funnelhouse.plans.contacts import duplicates, intake, sources
from funnelhouse.plans.funnels import drift, history, milestones, steps, timing
from funnelhouse.plans.leads import (
    attribution,
    cohort,
    detail,
    ladders,
    regions,
    scorecards,
    signals,
)
from funnelhouse.plans.revenue import conversions, gateway, origins, payments
from funnelhouse.plans.reviews import cards, forecasts, periodic
from funnelhouse.plans.staff import activity, consultants, credit, meetings
from funnelhouse.plans.web import traffic

Report = Callable[..., DataFrame]

# Each report takes the warehouse, then any of these keyword arguments: `period` or tagged
# `periods`, `today` and `exchange_rate`. All other parameters have defaults.
REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        signals.contact_signals,
        ladders.contact_tracking_evidence,
        ladders.contact_crm_evidence,
        cohort.lead_cohort,
        attribution.lead_attribution,
        attribution.headline_leads,
        detail.lead_detail,
        detail.lead_drilldown,
        detail.inquiry_channels,
        detail.lead_outcomes,
        scorecards.source_scorecard,
        regions.regional_lead_scorecard,
        regions.lead_breakdown,
        scorecards.daily_leads_top_sources,
        scorecards.executive_kpis,
        scorecards.kpi_change_flags,
        sources.contact_source_classes,
        sources.contact_latest_source,
        sources.contact_channels,
        sources.latest_utm,
        sources.lead_platform,
        intake.new_contact_profile,
        intake.new_contact_detail,
        intake.unified_leads,
        duplicates.duplicate_opportunities,
        duplicates.contact_identity_clusters,
        conversions.contact_conversions,
        conversions.conversions_by_office,
        conversions.enrolment_detail,
        conversions.enrolments_by_region,
        origins.conversion_detail,
        origins.conversions_by_source,
        payments.revenue_by_payer,
        payments.revenue_by_source,
        payments.revenue_by_campaign,
        payments.revenue_by_service_region,
        gateway.gateway_balance_report,
        gateway.paid_consultations,
        steps.chained_funnel,
        steps.fresh_cohort_funnel,
        steps.fresh_cohort_bookings,
        steps.rank_funnel_by_follower,
        milestones.milestone_flags,
        milestones.milestone_detail,
        milestones.intake_summary,
        milestones.stage_levels,
        history.history_funnel,
        history.history_funnel_detail,
        history.new_lead_outcomes,
        timing.journey_leads,
        timing.journey_velocity,
        timing.furthest_stages,
        timing.stage_dwell,
        timing.stage_age_quantiles_approx,
        drift.cohort_drift,
        drift.later_lead_activity,
        accounts.campaign_accounts,
        delivery.ad_scorecard,
        delivery.ad_daily_trend,
        delivery.ad_campaign_metrics,
        delivery.ad_lead_type_mix,
        delivery.ad_spend_report,
        campaigns.campaign_performance,
        campaigns.campaign_crm_outcomes,
        campaigns.campaign_verdicts,
        social.aligned_social_leads,
        social.cost_per_social_deal,
        social.returning_leads,
        social.opportunity_mix,
        traffic.web_scorecard,
        traffic.web_daily_trend,
        traffic.traffic_by_region,
        traffic.page_conversion,
        traffic.top_search_results,
        meetings.appointment_stats,
        meetings.appointment_detail,
        meetings.daily_bookings,
        meetings.weekly_booking_modes,
        meetings.slot_utilisation,
        consultants.consultant_show_rates,
        consultants.show_rate_benchmark,
        consultants.consultant_matrix,
        consultants.consultation_takings,
        consultants.calendar_results,
        activity.follower_activity,
        activity.follower_activity_detail,
        activity.staged_activity,
        activity.activity_by_stage,
        activity.staff_reach_approx,
        credit.opportunity_credit_matrix,
        credit.opportunity_breakdown,
        credit.pipeline_status_matrix,
        cards.executive_cards_by_region,
        cards.performance_extremes,
        periodic.business_review,
        periodic.management_period_report,
        periodic.consultant_enrolments,
        periodic.tier_lead_metrics,
        periodic.trailing_lead_metrics,
        periodic.booking_trend_overlay,
        periodic.period_figures,
        periodic.goal_tracking,
        forecasts.forecast_daily_metrics,
        forecasts.forecast_period_figures,
        forecasts.forecast_campaign_weekly,
        forecasts.planning_projection,
    )
}


class UnknownReportError(LookupError):
    """Raised when no report is registered under the requested name."""


def find_report(name: str) -> Report:
    if name not in REPORTS:
        raise UnknownReportError(f"There is no report named {name!r}")
    return REPORTS[name]
