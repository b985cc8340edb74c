"""Source attribution for conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import PAID_CLASS, WEBSITE_CLASSES
from funnelhouse.functions.columns import (
    case_when,
    branch_if_not_null,
    named,
    map_values,
)
from funnelhouse.functions.stages import has_status
from funnelhouse.functions.text import first_non_empty, is_non_empty, contains_any
from funnelhouse.functions.tracking import CAMPAIGN_ESCAPES, decoded
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike
from funnelhouse.operators.totals import sum_by_key, share_of_total
from funnelhouse.periods import Period
from funnelhouse.plans.leads.ladders import TOUCH_SOURCES, normalize_event_source
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    SOCIAL_CHANNELS,
    join_contact_facts,
    get_preferred_conversation,
    get_latest_appointment,
    get_latest_submission,
)
from funnelhouse.plans.revenue.conversions import conversions


def conversion_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return each conversion with the contact's source and their latest appointment's calendar."""
    latest_appointments = get_latest_appointment(
        wh.whole.valid_appointments, "calendar_id"
    )
    converted_contacts = join_contact_facts(
        attribute_conversions(wh, period.alone()), latest_appointments
    )
    return wh.catalog.with_calendar_name(converted_contacts).select(
        "contact_id",
        "conv_type",
        "email",
        "changed_date",
        *DEAL_STATE_COLUMNS,
        "calendar_id",
        "calendar_name",
        "source",
        "source_detail",
    )


def attribute_conversions(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Enrich each period's conversions with contact columns, `source` and `source_detail`."""
    latest_submissions = get_latest_submission(
        wh.whole.named_submissions,
        "campaign",
        "event_source",
        "form_name",
        "referrer",
        "url_source",
        "url_campaign",
    )
    contacts = join_contact_facts(
        wh.contacts, latest_submissions, get_preferred_conversation(wh.whole)
    )
    channel = col("channel")
    source_detail = first_non_empty(
        "campaign",
        decoded("url_campaign", CAMPAIGN_ESCAPES),
        "form_name",
        when(channel.isin(*SOCIAL_CHANNELS), channel),
    )
    conversion_columns = (
        "tag",
        "contact_id",
        "conv_type",
        "changed_date",
        *DEAL_STATE_COLUMNS,
    )
    converted_contacts = (
        conversions(wh, periods)
        .select(*conversion_columns)
        .join(contacts, "contact_id")
    )
    return converted_contacts.withColumns(
        {"source": _source(), "source_detail": source_detail}
    )


def conversions_by_source(wh: Warehouse, period: Period) -> DataFrame:
    """Count conversions per source, split by type, with each source's share of the total."""
    conv_type = col("conv_type")
    counts = named(
        conversions=lit(True),
        coes=conv_type == "COE",
        pocs=conv_type == "POC",
        won=has_status("won"),
    )
    totals = sum_by_key(
        ["source"], conversion_detail(wh, period).select("source", *counts)
    )
    return totals.withColumn("share", share_of_total("conversions"))


def _source() -> Column:
    """Classify a contact's source. No cohort rule applies, as they may long predate the period."""
    event_source = col("event_source")
    channel = col("channel")
    source_class = col("source_class")
    is_from_search = contains_any(
        "url_source", "google", "bing", "chatgpt"
    ) | contains_any("referrer", "google", "bing")
    return case_when(
        [
            (is_non_empty("campaign"), V.PAID_SOCIAL),
            ((event_source == V.REFERRAL) & is_from_search, V.ORGANIC_SEARCH),
            (
                event_source.isin(*V.TRAFFIC_SOURCES),
                normalize_event_source(event_source),
            ),
            (channel == "Facebook", V.PAID_SOCIAL),
            (channel.isin(*SOCIAL_CHANNELS), V.SOCIAL_MEDIA),
            (is_non_empty(event_source), event_source),
            (source_class == PAID_CLASS, V.PAID_SOCIAL),
            (source_class.isin(*WEBSITE_CLASSES), V.ORGANIC_SEARCH),
            branch_if_not_null(map_values(lower("first_source"), TOUCH_SOURCES)),
        ],
        V.OTHER_OR_UNKNOWN,
    )
