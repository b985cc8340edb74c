"""Campaign reports that combine ad delivery with CRM outcomes."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, greatest, isnotnull, lit, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import PAID_CLASS
from funnelhouse.functions.columns import case_when, named
from funnelhouse.functions.numbers import (
    converted,
    decimal_literal,
    to_money,
    safe_divide,
)
from funnelhouse.functions.stages import at_or_past, has_status
from funnelhouse.functions.text import fill_empty
from funnelhouse.functions.tracking import campaign_key, extract_campaign
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.ads.accounts import campaign_accounts
from funnelhouse.plans.leads.attribution import (
    get_attributed_leads,
    is_countable_lead,
    is_paid_lead,
)
from funnelhouse.plans.leads.signals import ExtraSignals
from funnelhouse.plans.per_contact import (
    join_contact_facts,
    get_last_created_deal,
    aggregate_by_contact,
    get_recent_leads,
)
from funnelhouse.plans.revenue.conversions import has_converted

DEAL_STATUSES = ("open", "won", "lost", "abandoned")


@dataclass(frozen=True)
class CampaignTargets:
    """Campaign performance targets. Amounts are in the ad currency."""

    cost_per_lead: float = 20
    booking_rate: float = 0.2
    cost_per_booking: float = 200

    # Minimum spend at which zero bookings indicates poor performance rather than chance.
    trial_spend: float = 50

    # Recommend more budget when cost per lead is below this fraction of the target.
    scale_below: float = 0.75


DEFAULT_TARGETS = CampaignTargets()


def campaign_performance(
    wh: Warehouse, period: Period, exchange_rate: Decimal
) -> DataFrame:
    """Return the period's delivery, countable paid leads and cost metrics per campaign key."""
    ads_df = wh.ad_days(period).select(
        "spend",
        "impressions",
        "link_clicks",
        *named(campaign_key=campaign_key("campaign_name"), ad_rows=lit(True)),
    )
    extra_signals = ExtraSignals(deals={"converted": has_converted(period)})
    cohort_df = get_attributed_leads(wh, period.alone(), extra_signals)
    leads_df = cohort_df.filter(is_paid_lead() & is_countable_lead()).select(
        "booked",
        "showed",
        "converted",
        *named(
            campaign_key=campaign_key("campaign"),
            leads=lit(True),
            days_waited=datediff("booked_date", "lead_date"),
        ),
    )

    # Leads count only if their campaign has an account. Checking this after aggregation avoids
    # joining every lead on a key that is skewed towards one campaign.
    accounts_df = campaign_accounts(wh).select("campaign_key", "account_label")
    has_account = isnotnull("account_label")
    lead_metrics = ("leads", "booked", "showed", "converted")
    campaigns_df = (
        sum_by_key(["campaign_key"], ads_df, leads_df)
        .filter("campaign_key != ''")
        .join(accounts_df, "campaign_key", "left")
        .filter(has_account | (col("ad_rows") > 0))
        .withColumns(
            {name: when(has_account, col(name)).otherwise(0) for name in lead_metrics}
        )
        .withColumn("spend", converted("spend", exchange_rate))
    )
    return campaigns_df.select(
        "campaign_key",
        "account_label",
        "spend",
        "impressions",
        "link_clicks",
        *lead_metrics,
        *named(
            cpl=safe_divide("spend", "leads"),
            cpa=safe_divide("spend", "booked"),
            cost_per_click=safe_divide("spend", "link_clicks"),
            cpm=safe_divide(col("spend") * 1000, "impressions"),
            link_ctr=safe_divide(col("link_clicks") * 100, "impressions"),
            booking_rate=safe_divide("booked", "leads"),
            show_rate=safe_divide("showed", "booked"),
            days_to_book=safe_divide("days_waited", "booked"),
            is_active=expr("spend > 0 OR impressions > 0"),
        ),
    )


def campaign_crm_outcomes(wh: Warehouse, period: Period) -> DataFrame:
    """Return paid leads' deal outcomes and the ad network vs. CRM lead gap per CRM campaign label."""
    shows_df = aggregate_by_contact(
        wh.whole.appointments.filter("outcome = 'show'"), showed=lit(True)
    )
    latest_deal_df = get_last_created_deal(
        wh.whole.deals, "pipeline_name", "stage_order", "status"
    )
    has_booked = (
        (
            at_or_past(V.EDUCATION, V.BOOKED_ORDER)
            & (col("stage_order") < V.PARKING_ORDER)
        )
        | at_or_past(V.VISA, V.VISA_BOOKED_ORDER)
        | at_or_past(V.ADMISSION, 0)
    )
    paid_leads_df = get_recent_leads(wh, period).filter(
        col("source_class") == PAID_CLASS
    )
    leads_df = join_contact_facts(paid_leads_df, shows_df, latest_deal_df).select(
        *named(
            campaign=fill_empty(extract_campaign("stored_source"), V.NO_CAMPAIGN),
            crm_leads=lit(True),
            showed="showed",
            bookings=has_booked,
        ),
        *(has_status(status).alias(f"{status}_count") for status in DEAL_STATUSES),
    )
    delivery_df = wh.ad_days(period).filter(isnotnull("campaign_name"))
    ads_df = delivery_df.selectExpr(
        "campaign_name AS campaign", "spend", "impressions", "result_leads AS ad_leads"
    )
    return sum_by_key(["campaign"], leads_df, ads_df).withColumns(
        {"spend": to_money("spend"), "lead_gap": expr("ad_leads - crm_leads")}
    )


def campaign_verdicts(
    wh: Warehouse, period: Period, targets: CampaignTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Classify each campaign with impressions in the period as Kill, Optimize, Scale or Keep."""
    spend = col("spend")
    bookings = col("bookings")
    crm_leads = greatest("crm_leads", lit(1))
    scale_cpl_threshold = decimal_literal(targets.cost_per_lead) * decimal_literal(
        targets.scale_below
    )

    # Cross-multiply the rates so rounding cannot misclassify a campaign that is exactly on target.
    high_booking_cost = (bookings > 0) & (
        spend > bookings * decimal_literal(targets.cost_per_booking)
    )
    low_booking_rate = bookings < crm_leads * decimal_literal(targets.booking_rate)
    verdict = case_when(
        [
            ((spend >= decimal_literal(targets.trial_spend)) & (bookings == 0), "Kill"),
            (high_booking_cost | low_booking_rate, "Optimize"),
            ((spend > 0) & (spend < col("ad_leads") * scale_cpl_threshold), "Scale"),
        ],
        "Keep",
    )
    active_df = campaign_crm_outcomes(wh, period).filter("impressions > 0")
    return active_df.select(
        "campaign",
        "spend",
        "bookings",
        *named(
            cpl=safe_divide(spend, "ad_leads"),
            cost_per_booking=safe_divide(spend, bookings),
            booking_rate=safe_divide(bookings, "crm_leads"),
            verdict=verdict,
        ),
    )
