"""Net revenue from CRM payments, by payer, source, service and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import PAID_CLASS, WEBSITE_CLASSES, region
from funnelhouse.functions.columns import case_when, named
from funnelhouse.functions.dates import utc_day
from funnelhouse.functions.numbers import to_money
from funnelhouse.functions.stages import in_pipeline
from funnelhouse.functions.text import fill_empty, is_non_empty, is_one_of
from funnelhouse.functions.tracking import extract_campaign
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike, get_bounding_period, tag_periods
from funnelhouse.operators.totals import share_of_total
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    join_contact_facts,
    get_latest_submission,
    get_last_created_deal,
    drop_null_contacts,
)

# Maps each service line to its pipelines.
SERVICE_LINES = {
    "Visa applications": (V.VISA, V.VISA_SERVICE, V.ADMISSION),
    "Education placements": (V.EDUCATION,),
    "Skills": (V.SKILLS,),
}


def aggregate_net_payments(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Compute `revenue` and `last_payment_date` per contact and period `tag`, using UTC dates."""
    bounding_period = get_bounding_period(periods)
    payments = drop_null_contacts(wh.succeeded_payments).filter(
        bounding_period.has_utc("created_at")
    )
    payment_date = utc_day("created_at")
    return (
        tag_periods(payments, payment_date, periods)
        .groupBy("contact_id", "tag")
        .agg(
            *named(
                revenue=to_money(F.sum("net")), last_payment_date=F.max(payment_date)
            )
        )
    )


def _get_payers(wh: Warehouse, period: Period) -> DataFrame:
    return aggregate_net_payments(wh.whole, period.alone()).join(
        wh.contacts, "contact_id"
    )


def revenue_by_payer(wh: Warehouse, period: Period) -> DataFrame:
    """Return revenue per known payer, with the source from their latest form or contact record."""
    latest_forms = get_latest_submission(
        wh.whole.forms, "campaign", "session_source", "event_source"
    )
    source_class = col("source_class")

    def has_event_source(*sources: str) -> Column:
        return is_one_of("event_source", *sources)

    is_from_ad = is_non_empty("campaign") | is_one_of("session_source", V.PAID_SOCIAL)
    source = case_when(
        [
            (
                is_from_ad
                | has_event_source(V.PAID_SOCIAL)
                | (source_class == PAID_CLASS),
                V.PAID_SOCIAL,
            ),
            (
                has_event_source(V.ORGANIC_SEARCH)
                | source_class.isin(*WEBSITE_CLASSES),
                V.ORGANIC_SEARCH,
            ),
            (
                has_event_source(V.REFERRAL) | is_one_of("first_source", V.REFERRAL),
                V.REFERRAL,
            ),
            (has_event_source(V.DIRECT, V.DIRECT_TRAFFIC), V.DIRECT),
            (has_event_source(V.SOCIAL_MEDIA), V.SOCIAL_MEDIA),
        ],
        V.OTHER_OR_UNKNOWN,
    )
    return join_contact_facts(_get_payers(wh, period), latest_forms).select(
        "contact_id", "email", source.alias("source"), "revenue", "last_payment_date"
    )


def revenue_by_source(wh: Warehouse, period: Period) -> DataFrame:
    """Aggregate payers and net revenue by source, with each source's share of total revenue."""
    aggregates = named(
        payers=count("*"),
        revenue=to_money(F.sum("revenue")),
        last_payment_date=F.max("last_payment_date"),
    )
    source_totals = revenue_by_payer(wh, period).groupBy("source").agg(*aggregates)
    return source_totals.withColumn("revenue_share", share_of_total("revenue"))


def revenue_by_campaign(wh: Warehouse, period: Period) -> DataFrame:
    """Aggregate payers and net revenue by the campaign in the payer's stored source label."""
    campaign = fill_empty(extract_campaign("stored_source"), V.NO_CAMPAIGN)
    return (
        _get_payers(wh, period)
        .groupBy(campaign.alias("campaign"))
        .agg(*named(payers=count("*"), revenue=to_money(F.sum("revenue"))))
    )


def revenue_by_service_region(wh: Warehouse, period: Period) -> DataFrame:
    """Aggregate payers and net revenue by region and the service line of the payer's newest deal."""
    latest_deals = get_last_created_deal(
        wh.whole.deals.filter("pipeline_name IS NOT NULL"), "pipeline_name"
    )
    service = case_when(
        [
            (isnull("pipeline_name"), "Paid consultations"),
            *(
                (in_pipeline(*pipelines), service_line)
                for service_line, pipelines in SERVICE_LINES.items()
            ),
        ],
        "Other",
    )
    return (
        join_contact_facts(_get_payers(wh, period), latest_deals)
        .groupBy(*named(service=service, region=region("city")))
        .agg(*named(payers=count("*"), revenue=to_money(F.sum("revenue"))))
    )
