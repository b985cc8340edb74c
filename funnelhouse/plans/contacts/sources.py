"""Contact source attribution, independent of the reporting period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import case_when, branch_if_not_null, map_values
from funnelhouse.functions.text import (
    first_non_empty,
    is_non_empty,
    is_one_of,
    contains_any,
    non_empty,
    fill_null,
)
from funnelhouse.functions.tracking import (
    matches_traffic_source,
    decoded,
    submission_label,
)
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.plans.per_contact import (
    PLATFORM_CHANNELS,
    join_contact_facts,
    get_preferred_conversation,
    get_latest_appointment,
    get_latest_submission,
)

META = "Facebook / Meta"

# utm_source values sent by Meta ad placements.
META_SOURCES = ("fb", "facebook", "facebook+ad", "meta", "an")

# Fallback platform when only the form's traffic source is available.
PLATFORM_BY_TRAFFIC_SOURCE = {
    "Email Marketing": "Email",
    V.PAID_SOCIAL: "Meta Ads (Paid Social)",
    V.SOCIAL_MEDIA: "Social (other)",
    V.ORGANIC_SEARCH: V.ORGANIC_SEARCH,
    V.REFERRAL: V.REFERRAL,
    V.DIRECT: V.DIRECT,
    V.DIRECT_TRAFFIC: V.DIRECT,
}


def contact_source_classes(wh: Warehouse) -> DataFrame:
    """Return each contact's free-text source and its keyword-based source class."""
    return wh.contacts.select("contact_id", "source", "source_class")


def get_latest_submission_labels(wh: Warehouse) -> DataFrame:
    """Return the `submission_label` of each contact's latest submission."""
    labelled = wh.named_submissions.withColumn("submission_label", submission_label())
    return get_latest_submission(labelled, "submission_label")


def get_contacts_with_source(wh: Warehouse) -> DataFrame:
    """Return contacts with the most specific available `latest_source` and its `basis`."""
    latest_appointments = get_latest_appointment(
        wh.whole.tracked_appointments, "calendar_id"
    )
    calendars = wh.catalog.with_calendar_name(latest_appointments)
    contacts = join_contact_facts(
        wh.contacts, get_latest_submission_labels(wh.whole), calendars
    )
    source_columns = {
        "submission": "submission_label",
        "calendar": "calendar_name",
        "attribution": "latest_source",
    }
    return contacts.withColumns(
        {
            "latest_source": fill_null(first_non_empty(*source_columns.values()), ""),
            "basis": case_when(
                [
                    (is_non_empty(column), basis)
                    for basis, column in source_columns.items()
                ],
                "none",
            ),
        }
    )


def contact_latest_source(wh: Warehouse) -> DataFrame:
    """Return each contact's latest source, preferring submission, then calendar, then attribution."""
    return get_contacts_with_source(wh).select("contact_id", "latest_source", "basis")


def contact_channels(wh: Warehouse) -> DataFrame:
    """Return the highest-priority channel for each contact with a conversation."""
    channels = get_preferred_conversation(wh.whole, PLATFORM_CHANNELS).select(
        "contact_id", "channel"
    )
    return wh.in_region(channels)


def latest_utm(wh: Warehouse) -> DataFrame:
    """Return UTM fields from each contact's latest form, preferring stored values over the URL."""
    space_replacements = {"+": " "}
    space_and_plus_replacements = {**space_replacements, "%2B": "+"}
    fields = {
        "utm_source": non_empty(decoded("url_source", space_and_plus_replacements)),
        "utm_medium": non_empty(decoded("url_medium", space_and_plus_replacements)),
        "utm_campaign": first_non_empty(
            "campaign", decoded("url_campaign", space_replacements)
        ),
        "utm_content": first_non_empty(
            "utm_content", decoded("url_content", space_replacements)
        ),
        "session_source": non_empty("session_source"),
        "event_source": non_empty("event_source"),
    }
    latest_forms = get_latest_submission(
        wh.whole.forms.withColumns(fields), "submission_id", *fields
    )
    return wh.in_region(latest_forms)


def lead_platform(wh: Warehouse) -> DataFrame:
    """Infer each contact's platform from its latest form, falling back to conversation channel."""
    latest_forms = get_latest_submission(
        wh.whole.forms.withColumn("by_form", _form_platform()), "by_form"
    )
    channel = col("channel")
    channel_platform = case_when(
        [
            branch_if_not_null(
                map_values(channel, {"Facebook": META, "Google Business": "Google"})
            ),
            (channel != "Other", channel),
        ],
        V.OTHER_OR_UNKNOWN,
    )
    contacts = join_contact_facts(
        wh.contact_ids, latest_forms, contact_channels(wh.whole)
    )
    return contacts.select(
        "contact_id", coalesce("by_form", channel_platform).alias("platform")
    )


def _form_platform() -> Column:
    referrer_and_source = concat_ws(" ", "referrer", "url_source")
    return case_when(
        [
            (matches_traffic_source(("instagram",), ("ig", "instagram")), "Instagram"),
            *(
                (contains_any(referrer_and_source, name), name)
                for name in ("LinkedIn", "TikTok", "YouTube")
            ),
            (matches_traffic_source(("facebook", "fb."), META_SOURCES), META),
            (matches_traffic_source(("google",), ("google",)), "Google"),
            (contains_any("referrer", "bing"), "Bing"),
            (is_one_of("url_source", "email"), "Email"),
            branch_if_not_null(map_values("event_source", PLATFORM_BY_TRAFFIC_SOURCE)),
        ]
    )
