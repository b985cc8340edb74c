"""Keyword classification of CRM free-text fields. In each rule set, the first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnull, when

from funnelhouse.functions.columns import case_when
from funnelhouse.functions.rules import Rule, classify
from funnelhouse.functions.text import is_non_empty

# Keywords in the source of a contact or an opportunity.
SOURCE_CLASSES = (
    Rule("meta_paid", contains=("facebook", "instagram", "meta", "ig_", " fb", "ig ")),
    Rule("organic_seo", contains=("google", "seo", "organic")),
    Rule("chatbot", contains=("chat", "bot")),
    Rule("referral", contains=("refer",)),
    Rule("website_form", contains=("form", "contact us", "website", "homepage")),
    Rule("survey", contains=("survey", "quiz", "calculator")),
)
PAID_CLASS = "meta_paid"
WEBSITE_CLASSES = ("organic_seo", "website_form")

# Keywords in an opportunity's loss reason.
LOSS_CLASSES = (
    Rule(
        "not_qualified",
        contains=(
            "not eligible",
            "not qualified",
            "doesn't qualify",
            "no points",
            "ineligible",
        ),
    ),
    Rule(
        "no_response",
        contains=(
            "no response",
            "unreachable",
            "ghost",
            "no answer",
            "did not respond",
            "not responding",
        ),
    ),
    Rule("budget", contains=("budget", "too expensive", "cost", "afford", "price")),
    Rule("competitor", contains=("competitor", "went elsewhere", "other agent")),
)

# Spelling variants of appointment statuses.
OUTCOMES = (
    Rule("show", contains=("showed",), equals=("show",)),
    Rule("noshow", contains=("noshow", "no-show", "no show")),
    Rule("cancelled", contains=("cancel", "invalid")),
)

# Keywords in a stage name.
FUNNEL_STEPS = (
    Rule("lead", contains=("new lead", "qualifier", "pre sales")),
    Rule("booking", contains=("book", "appointment")),
    Rule("show", contains=("post consultation",), equals=("show",)),
    Rule("initial_requested", contains=("initial req", "initial received")),
    Rule("paid", contains=("paid", "payment")),
    Rule("coe_voe", contains=("coe", "voe"), equals=("won",)),
)

# Keywords in a message or conversation type.
MESSAGING_CHANNELS = (
    Rule("Facebook", contains=("facebook",), equals=("type_fb_messenger",)),
    Rule("Instagram", contains=("instagram",)),
    Rule("WhatsApp", contains=("whatsapp",)),
    Rule("TikTok", contains=("tiktok",)),
    Rule("Google Business", contains=("gmb",)),
    Rule("Web Chat", contains=("live_chat", "webchat")),
)
DIRECT_CHANNELS = (
    Rule("Email", contains=("email",)),
    Rule("Phone/SMS", contains=("sms", "call", "phone", "voicemail", "no_show")),
)

# Keywords in a contact's current or desired visa type.
VISA_BUCKETS = (
    Rule("485 / Visa Extension", contains=("485", "extension")),
    Rule("PR Pathway", contains=("pr", "permanent")),
    Rule("Education / Diploma", contains=("education", "diploma", "student")),
    Rule("Partner Visa", contains=("partner",)),
)

# Keywords in a city, for the two regions that have an office.
MELBOURNE = Rule("Melbourne", contains=("melb", "victoria"), equals=("vic",))
SYDNEY = Rule("Sydney", contains=("sydney", "wales"), equals=("nsw",))
REGIONS = ("Melbourne", "Sydney", "Others", "Unidentified")


def source_class(source: str) -> Column:
    return classify(source, SOURCE_CLASSES, "other")


def loss_class(reason: str) -> Column:
    return classify(reason, LOSS_CLASSES, "other")


def outcome(status: str) -> Column:
    return classify(status, OUTCOMES, "pending")


def funnel_step(stage_name: str) -> Column:
    return classify(stage_name, FUNNEL_STEPS, "other")


def channel(last_message_type: str, conversation_type: str) -> Column:
    """Classify a conversation's channel, preferring a messaging app over a later call or email."""
    return coalesce(
        classify(last_message_type, MESSAGING_CHANNELS),
        classify(conversation_type, MESSAGING_CHANNELS),
        classify(last_message_type, DIRECT_CHANNELS, "Other"),
    )


def visa_bucket(visa_type: str) -> Column:
    fallback = when(isnull(visa_type), "Unspecified").otherwise("Other")
    return coalesce(classify(visa_type, VISA_BUCKETS), fallback)


def region(city: str) -> Column:
    """Map a free-text city to a region. Text that matches both regions maps to 'Others'."""
    is_melbourne = expr(MELBOURNE.condition(city))
    is_sydney = expr(SYDNEY.condition(city))
    return case_when(
        [
            (~is_non_empty(city), "Unidentified"),
            (is_melbourne == is_sydney, "Others"),
            (is_melbourne, MELBOURNE.label),
        ],
        SYDNEY.label,
    )
