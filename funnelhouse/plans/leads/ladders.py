"""Two ordered rule sets ("ladders") for lead source attribution. The first matching rule applies.

The core rules use forms, channels and source classes, and are easy to explain. The complete rules
also use referrers, tracking parameters, marketing touches and manually entered sources, so they
leave fewer leads Unknown.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import PAID_CLASS, WEBSITE_CLASSES
from funnelhouse.functions.columns import (
    ColumnLike,
    CaseBranches,
    any_of,
    as_column,
    prevent_inlining,
    case_when,
    null_as_false,
    branch_if_not_null,
    named,
    map_values,
)
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.text import (
    first_non_empty,
    is_non_empty,
    is_one_of,
    contains_any,
    non_empty,
)
from funnelhouse.functions.tracking import (
    CAMPAIGN_ESCAPES,
    matches_traffic_source,
    campaign_letters,
    extract_campaign,
    decoded,
    is_listing_campaign,
    is_organic_medium,
)
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike
from funnelhouse.plans.ads.accounts import get_delivered_campaigns, join_campaigns
from funnelhouse.plans.leads.cohort import build_cohorts
from funnelhouse.plans.leads.signals import (
    NO_EXTRA_SIGNALS,
    ExtraSignals,
    build_contact_signals,
)

# Search engines and AI assistants. The CRM classifies visits from some of them as referrals.
SEARCH_ENGINES = (
    "google",
    "bing",
    "chatgpt",
    "perplexity",
    "gemini",
    "duckduckgo",
    "yahoo",
    "yandex",
    "brave",
    "claude",
)

# The subset of SEARCH_ENGINES that send their full domain as utm_source.
AI_ASSISTANTS = ("chatgpt", "perplexity", "gemini")

# Maps lowercased marketing touch sources to lead sources.
TOUCH_SOURCES = {
    "paid social": V.PAID_SOCIAL,
    "organic search": V.ORGANIC_SEARCH,
    "referral": V.REFERRAL,
    "social media": V.SOCIAL_MEDIA,
    "direct": V.DIRECT,
    "direct traffic": V.DIRECT,
}

# Maps the options of the staff-entered source field to lead sources.
DECLARED_SOURCES = {
    "Walk-in": V.WALK_IN,
    "Meta Ads": V.PAID_SOCIAL,
    "Social Media DM": V.SOCIAL_MEDIA,
    "Website Form": V.ORGANIC_SEARCH,
    "Chatbot": "Web Chat",
    "Email Marketing": "Email",
}

# The source of contacts who checked in at reception.
RECEPTION_APP = "Check-in App"

DIRECT_BOOKINGS = "Direct Bookings"
LEGACY_CLIENT = "Legacy CRM"


class AttributionConditions:
    """Conditions on a lead's signals, shared by both attribution rule sets."""

    def __init__(self) -> None:
        channel = col("channel")
        source_class = col("source_class")
        self.has_form = isnotnull("submission_id")
        self.has_deal = isnotnull("pipeline_name")
        self.has_email = is_non_empty("email")

        # An email thread is usually a confirmation sent by staff, not an inbound inquiry.
        self.has_asked = null_as_false(channel != "Email")
        self.wrote_on_facebook = channel == "Facebook"
        self.wrote_on_other_social = channel.isin("Instagram", "WhatsApp", "TikTok")

        self.classed_paid = source_class == PAID_CLASS
        self.classed_website = source_class.isin(*WEBSITE_CLASSES)
        self.filled_paid_form = (col("form_source") == V.PAID_SOCIAL) | (
            is_non_empty("form_campaign") & ~is_listing_campaign("form_campaign")
        )
        self.is_returning = local_day("first_deal_at") < col("since")
        self.did_nothing = ~(
            self.has_form
            | self.has_deal
            | expr("has_appointment OR has_paid")
            | self.classed_paid
            | self.classed_website
        )

        # A new contact still counts as a lead even if the follow-up automation failed.
        self.idle_label = case_when(
            [(self.has_asked, V.QUERIES), (col("is_created"), V.UNKNOWN)], V.NO_ACTIVITY
        )


def normalize_event_source(event_source: ColumnLike) -> Column:
    """The source that a form names, with the CRM's 'Direct traffic' shortened."""
    source = as_column(event_source)
    return when(source == V.DIRECT_TRAFFIC, V.DIRECT).otherwise(source)


def by_core_ladder(
    wh: Warehouse, periods: PeriodsLike, extras: ExtraSignals = NO_EXTRA_SIGNALS
) -> DataFrame:
    """Return cohorts with all signals and a `lead_source`, checking the strongest signals first."""
    conditions = AttributionConditions()
    from_listing = is_listing_campaign("campaign")
    rules = [
        (conditions.filled_paid_form, V.PAID_SOCIAL),
        (conditions.did_nothing & ~from_listing, conditions.idle_label),
        (conditions.wrote_on_facebook & conditions.has_email, V.PAID_SOCIAL),
        (from_listing, V.ORGANIC_SEARCH),
        (is_non_empty("form_source"), normalize_event_source("form_source")),
        (col("walked_in"), V.WALK_IN),
        (conditions.wrote_on_other_social & conditions.has_email, V.SOCIAL_MEDIA),
        (conditions.classed_paid, V.PAID_SOCIAL),
        (conditions.classed_website, V.ORGANIC_SEARCH),
        (conditions.is_returning, V.RETURNING_CLIENT),
    ]
    return _with_lead_source(build_cohorts(wh, periods, extras), rules)


def by_complete_ladder(
    wh: Warehouse, periods: PeriodsLike, extras: ExtraSignals = NO_EXTRA_SIGNALS
) -> DataFrame:
    """Like `by_core_ladder`, but apply the complete rules and add booking status and title."""
    extras = replace(
        extras,
        form={**extras.form, **_click_signal_columns()},
        booking=(*extras.booking, "appointment_status", "title"),
    )
    conditions = AttributionConditions()
    rules = [
        *_tracking_rules(conditions),
        *_contact_method_rules(conditions),
        *_contact_record_rules(conditions),
        (conditions.is_returning, V.RETURNING_CLIENT),
        *_behaviour_rules(conditions),
        *_fallback_rules(),
    ]
    return _with_lead_source(
        _with_attribution_signals(wh, build_cohorts(wh, periods, extras)), rules
    )


def contact_tracking_evidence(wh: Warehouse) -> DataFrame:
    """Return each contact's tracked campaign and its social and search origin flags."""
    contacts = _with_attribution_signals(
        wh, build_contact_signals(wh, {}, ExtraSignals(form=_click_signal_columns()))
    )
    return contacts.select(
        "contact_id",
        non_empty("form_name").alias("form_name"),
        "utm_source",
        "campaign",
        *named(
            ran_as_ad=null_as_false("ran_as_ad"),
            from_facebook=null_as_false(
                AttributionConditions().wrote_on_facebook | col("clicked_on_facebook")
            ),
            from_search=null_as_false("searched"),
        ),
        "is_google_organic",
        "is_query_only",
    )


def contact_crm_evidence(wh: Warehouse) -> DataFrame:
    """Infer each contact's source from CRM records, for use when tracking data is missing."""
    conditions = AttributionConditions()
    return (
        build_contact_signals(wh, {})
        .withColumn("query_channel", _inquiry_channel())
        .select(
            "contact_id",
            "query_channel",
            *named(
                touch_source=case_when(_contact_record_rules(conditions)),
                fallback_source=case_when(
                    [*_behaviour_rules(conditions), *_fallback_rules()], V.UNKNOWN
                ),
            ),
        )
    )


def _with_attribution_signals(wh: Warehouse, contacts: DataFrame) -> DataFrame:
    tagged_campaign = first_non_empty(
        "form_campaign", "link_campaign", extract_campaign("stored_source")
    )
    has_organic_touch = (
        is_listing_campaign("attribution_campaign")
        | is_organic_medium("first_medium")
        | is_organic_medium("latest_medium")
    )
    contacts = contacts.withColumns(
        {
            "campaign": coalesce(tagged_campaign, "attribution_campaign"),
            "letters": campaign_letters(tagged_campaign),
            "has_organic_touch": has_organic_touch,
            "is_google_organic": has_organic_touch | null_as_false("has_organic_form"),
            "query_channel": _inquiry_channel(),
        }
    )
    delivered_campaigns = get_delivered_campaigns(wh).filter(
        is_non_empty("campaign_name")
    )
    campaign_lookup = delivered_campaigns.select(
        *named(letters=campaign_letters("campaign_name"), ran_as_ad=lit(True))
    )
    return join_campaigns(
        wh, contacts, campaign_lookup.distinct(), "letters", campaign_letters
    )


def _with_lead_source(leads: DataFrame, rules: CaseBranches) -> DataFrame:
    overrides = [
        (~col("is_lead"), None),
        (col("stage_name") == V.JUNK_LEADS, V.NO_ACTIVITY),
    ]
    source = case_when([*overrides, *rules], V.UNKNOWN)
    return leads.withColumn("lead_source", prevent_inlining(source))


def _click_signal_columns() -> dict[str, Column]:
    """Return click attribution columns derived from a submission's referrer and page URL."""
    from_facebook = matches_traffic_source(
        referrers=("facebook", "fb."), sources=("fb", "facebook")
    )
    from_instagram = matches_traffic_source(
        referrers=("instagram",), sources=("ig", "instagram")
    )
    referrer_and_source = concat_ws(" ", "referrer", "url_source")
    network_rules = [
        (from_instagram, "Instagram"),
        (contains_any(referrer_and_source, "linkedin"), "LinkedIn"),
        (contains_any(referrer_and_source, "tiktok"), "TikTok"),
        (contains_any("referrer", "youtube"), "YouTube"),
        (from_facebook, "Facebook"),
    ]
    return {
        "utm_source": non_empty(lower("url_source")),
        "link_campaign": decoded("url_campaign", CAMPAIGN_ESCAPES),
        "click_network": case_when(network_rules),
        "clicked_on_facebook": from_facebook,
        "searched": matches_traffic_source(SEARCH_ENGINES, SEARCH_ENGINES)
        | contains_any("url_source", *AI_ASSISTANTS),
        "has_organic_form": is_listing_campaign("campaign")
        | is_listing_campaign("url_campaign")
        | is_organic_medium("url_medium"),
    }


def _tracking_rules(conditions: AttributionConditions) -> CaseBranches:
    """Return rules based on click and form tracking. Paid takes precedence over organic."""
    form_source = col("form_source")
    from_search = col("searched")
    return [
        (conditions.filled_paid_form, V.PAID_SOCIAL),
        (conditions.did_nothing & ~col("has_organic_touch"), conditions.idle_label),
        (
            (conditions.wrote_on_facebook | col("clicked_on_facebook"))
            & conditions.has_email,
            V.PAID_SOCIAL,
        ),
        (col("ran_as_ad"), V.PAID_SOCIAL),
        (col("is_google_organic"), V.ORGANIC_SEARCH),
        ((form_source == V.REFERRAL) & from_search, V.ORGANIC_SEARCH),
        (form_source.isin(*V.TRAFFIC_SOURCES), normalize_event_source(form_source)),
    ]


def _contact_method_rules(conditions: AttributionConditions) -> CaseBranches:
    """Return rules based on contact method. A chat with no email address is only an inquiry."""
    return [
        (col("walked_in"), V.WALK_IN),
        (conditions.wrote_on_other_social & conditions.has_email, V.SOCIAL_MEDIA),
        (is_non_empty("form_source"), col("form_source")),
        (_is_inquiry_only(conditions) & ~conditions.has_email, V.QUERIES),
    ]


def _contact_record_rules(conditions: AttributionConditions) -> CaseBranches:
    """Return rules based on the contact record, which covers the ad network's native lead forms."""
    return [
        (conditions.classed_paid, V.PAID_SOCIAL),
        (conditions.classed_website, V.ORGANIC_SEARCH),
        branch_if_not_null(map_values(lower("first_source"), TOUCH_SOURCES)),
        branch_if_not_null(map_values(lower("latest_source"), TOUCH_SOURCES)),
    ]


def _behaviour_rules(conditions: AttributionConditions) -> CaseBranches:
    """Return rules that infer the source from deals, bookings and payments."""
    no_form_or_inquiry = ~conditions.has_form & ~conditions.has_asked
    pipeline = col("pipeline_name")
    in_funnel = any_of(pipeline.startswith(prefix) for prefix in V.FUNNEL_PREFIXES)
    return [
        (no_form_or_inquiry & col("has_appointment"), DIRECT_BOOKINGS),
        # A paying contact who is not in any funnel was migrated from the previous CRM.
        (
            no_form_or_inquiry & col("has_paid"),
            when(in_funnel, V.UNKNOWN).otherwise(LEGACY_CLIENT),
        ),
        (_is_inquiry_only(conditions), V.QUERIES),
    ]


def _fallback_rules() -> CaseBranches:
    """Return fallback rules: manually entered sources first, the conversation channel last."""
    channel_sources = {
        "SMS": "SMS",
        "Call": "Direct call",
        "Web Chat": "Web Chat",
        "Email": "Email",
    }
    return [
        branch_if_not_null(map_values("declared_source", DECLARED_SOURCES)),
        (col("source") == RECEPTION_APP, V.WALK_IN),
        (is_one_of("source", "fb", "facebook"), V.PAID_SOCIAL),
        (is_one_of("source", "ig", "instagram"), V.SOCIAL_MEDIA),
        (col("pipeline_name").startswith(V.LEGACY_PREFIX), V.UNKNOWN),
        branch_if_not_null(map_values("query_channel", channel_sources)),
    ]


def _is_inquiry_only(conditions: AttributionConditions) -> Column:
    return conditions.has_asked & ~conditions.has_form & ~conditions.has_deal


def _inquiry_channel() -> Column:
    """Return the conversation channel, splitting 'Phone/SMS' into 'SMS' and 'Call'."""
    phone_channel = when(col("last_message_type") == "TYPE_SMS", "SMS").otherwise(
        "Call"
    )
    return when(col("channel") == "Phone/SMS", phone_channel).otherwise(col("channel"))
