"""Contacts acquired in a period, classified by simpler rules than the full attribution model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lower

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import (
    PAID_CLASS,
    WEBSITE_CLASSES,
    region,
    visa_bucket,
)
from funnelhouse.functions.columns import (
    any_row_matches,
    case_when,
    null_as_false,
    branch_if_not_null,
    named,
    map_values,
)
from funnelhouse.functions.identity import is_auto_responder
from funnelhouse.functions.text import (
    first_non_empty,
    is_non_empty,
    contains_any,
    fill_null,
)
from funnelhouse.functions.tracking import submission_label
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.periods import Period
from funnelhouse.plans.contacts.sources import (
    contact_channels,
    get_latest_submission_labels,
)
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    join_contact_facts,
    get_latest_submission,
    get_last_created_deal,
    aggregate_by_contact,
    get_recent_leads,
)

PAID_BUCKET = "Meta Paid"
ORGANIC_BUCKET = "Organic / SEO"
SOCIAL_BUCKET = "Social Media"

# Maps lowercase unpaid traffic sources to the marketing team's buckets.
UNPAID_BUCKETS = {
    "organic search": ORGANIC_BUCKET,
    "referral": "Referral",
    "direct": "Direct",
    "direct traffic": "Direct",
    "social media": SOCIAL_BUCKET,
}


def _get_new_contacts(wh: Warehouse, period: Period) -> DataFrame:
    return wh.contacts.filter(period.has_utc("date_added")).withColumns(
        {"region": region("city"), "visa_bucket": visa_bucket("visa_type")}
    )


def new_contact_profile(wh: Warehouse, period: Period) -> DataFrame:
    """Count contacts added in the period (UTC) by source class, region and visa interest."""
    grouped = _get_new_contacts(wh, period).groupBy(
        "source_class", "region", "visa_bucket"
    )
    return grouped.agg(count("*").alias("contacts"))


def new_contact_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return the contacts counted in `new_contact_profile`, with their latest source and deal."""
    latest_deal_df = get_last_created_deal(wh.whole.deals, *DEAL_STATE_COLUMNS)
    contacts_df = join_contact_facts(
        _get_new_contacts(wh, period),
        get_latest_submission_labels(wh.whole),
        latest_deal_df,
    )
    return contacts_df.select(
        "contact_id",
        "email",
        "date_added",
        "source_class",
        "region",
        "visa_bucket",
        coalesce("submission_label", "latest_source").alias("latest_source"),
        *DEAL_STATE_COLUMNS,
    )


def unified_leads(wh: Warehouse, period: Period) -> DataFrame:
    """Return new and reactivated leads with their source bucket and meeting status for the period."""
    latest_submission_df = get_latest_submission(
        wh.whole.named_submissions.withColumn("submission_label", submission_label()),
        "kind",
        "form_name",
        "campaign",
        "event_source",
        "submission_label",
    )
    meetings_df = aggregate_by_contact(
        wh.whole.tracked_appointments.filter(period.has_utc("start_time")),
        showed=any_row_matches(col("outcome") == "show"),
    )
    leads_df = join_contact_facts(
        get_recent_leads(wh, period).filter(~is_auto_responder("contact_name")),
        latest_submission_df,
        meetings_df,
        contact_channels(wh.whole),
        get_last_created_deal(wh.whole.deals, *DEAL_STATE_COLUMNS),
    )
    return leads_df.select(
        "contact_id",
        "email",
        "lead_date",
        "kind",
        "form_name",
        "campaign",
        "event_source",
        *named(
            source_bucket=_source_bucket(),
            latest_source=coalesce("submission_label", "latest_source"),
            has_meeting=isnotnull("showed"),
            showed=null_as_false("showed"),
        ),
        *DEAL_STATE_COLUMNS,
    )


def _source_bucket() -> Column:
    event_source = col("event_source")
    source_class = col("source_class")
    form_bucket = map_values(lower(event_source), UNPAID_BUCKETS)
    # Treat Facebook as a paid channel, even when the form reports the source as social media.
    is_paid_channel = (col("channel") == "Facebook") & ~null_as_false(
        form_bucket != SOCIAL_BUCKET
    )
    return case_when(
        [
            (
                is_non_empty("campaign")
                | (event_source == V.PAID_SOCIAL)
                | is_paid_channel,
                PAID_BUCKET,
            ),
            branch_if_not_null(form_bucket),
            (contains_any("form_name", "chat"), "Chatbot"),
            (source_class == PAID_CLASS, PAID_BUCKET),
            (source_class.isin(*WEBSITE_CLASSES), ORGANIC_BUCKET),
            branch_if_not_null(map_values(lower("first_source"), UNPAID_BUCKETS)),
        ],
        fill_null(first_non_empty(event_source, "first_source"), "Other"),
    )
