"""Transform raw CRM feeds into flat tables with one current row per record.

Each feed is flattened before deduplication, so only narrow rows are shuffled. The tables store
catalog IDs rather than names, so renaming a catalog entry does not require a reload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    lit,
    size,
    try_element_at,
    when,
)

from funnelhouse.functions.classes import channel, loss_class, outcome, source_class
from funnelhouse.functions.columns import ColumnLike, named
from funnelhouse.functions.dates import parse_time
from funnelhouse.functions.identity import phone_key
from funnelhouse.functions.numbers import zero_if_null
from funnelhouse.functions.text import first_non_empty, contains_any, non_empty, trimmed
from funnelhouse.functions.tracking import page_path, extract_url_parameter
from funnelhouse.operators.latest import get_current_records
from funnelhouse.sources import feeds

# Candidate paths for an appointment's paid amount, in priority order.
AMOUNT_PARENT_PATHS = ("payment_details", "payment", "meta.payment")
AMOUNT_FIELD_NAMES = ("amountpaid", "amount_paid", "total_amount", "amount")

CHAT_WIDGET_FORM = "Chat Widget Form"


def explode_current_children(
    raw: DataFrame, parent_key: str, children: ColumnLike, child_column: str
) -> DataFrame:
    """Explode each current record's `children` array into one row per distinct non-empty value.

    A record without children yields a tombstone (null child) that deletes its earlier links.
    """
    parents = raw.select(
        col("id").alias(parent_key),
        _distinct_non_empty(children).alias(child_column),
        "seq",
    )
    return get_current_records(parents, parent_key).withColumn(
        child_column, explode_outer(child_column)
    )


def _distinct_non_empty(entries: ColumnLike) -> Column:
    return array_distinct(F.filter(entries, lambda entry: entry != ""))


def opportunities(raw: DataFrame) -> DataFrame:
    """Return deals with source and loss classes, preferring the nested contact's location."""
    versions = raw.select(
        "contact_id",
        "pipeline_id",
        "stage_id",
        "status",
        "source",
        "lost_reason",
        "seq",
        "created_at",
        "updated_at",
        "last_stage_change_at",
        "last_status_change_at",
        *named(
            opportunity_id="id",
            opportunity_name="name",
            monetary_value=zero_if_null("monetary_value"),
            owner_id="assigned_to",
            follower_ids=_distinct_non_empty("followers"),
            source_class=source_class("source"),
            loss_class=loss_class("lost_reason"),
            country=coalesce(non_empty("contact.country"), "country"),
            city=coalesce(non_empty("contact.city"), "city"),
        ),
    )
    return get_current_records(versions, "opportunity_id")


def followers(raw: DataFrame) -> DataFrame:
    """Return the staff who follow each current deal."""
    return explode_current_children(raw, "opportunity_id", "followers", "follower_id")


def conversations(raw: DataFrame) -> DataFrame:
    """Return conversations with their channel. Timestamps arrive as epoch ms or ISO strings."""
    versions = raw.select(
        "contact_id",
        "conv_type",
        "last_message_type",
        "seq",
        *named(
            conversation_id="id",
            channel=channel("last_message_type", "conv_type"),
            last_message_at=parse_time("last_message_date"),
            date_added=parse_time("date_added"),
        ),
    )
    return get_current_records(versions, "conversation_id")


def messages(raw: DataFrame) -> DataFrame:
    """Return message metadata: participants, type, direction and timestamp."""
    versions = raw.select(
        "conversation_id",
        "contact_id",
        "user_id",
        "direction",
        "date_added",
        "seq",
        *named(
            message_id="id", message_type=first_non_empty("message_type", "alt_type")
        ),
    )
    return get_current_records(versions, "message_id")


def stage_events(raw: DataFrame) -> DataFrame:
    """Extract stage change events from the messages feed.

    Other messages become tombstones with only an ID and `seq`, because an earlier version may
    have been an event.
    """
    event_sql = """IF(
        activity.data.id IS NOT NULL AND activity.data.stage.new_stage_name != '',
        struct(
            activity.data.id AS opportunity_id, contact_id,
            activity.data.pipeline AS pipeline_name,
            activity.data.stage.old_stage_name AS old_stage,
            activity.data.stage.new_stage_name AS new_stage, date_added AS changed_at),
        NULL)"""
    versions = raw.selectExpr("id AS event_id", f"{event_sql} AS event", "seq")
    return get_current_records(
        versions.select("event_id", "event.*", "seq"), "event_id"
    )


def appointments(raw: DataFrame) -> DataFrame:
    """Return appointments with their outcome and first non-null, non-zero amount (default 0)."""
    amount_exprs = [
        f"nullif({path}.{name}, 0)"
        for path in AMOUNT_PARENT_PATHS
        for name in AMOUNT_FIELD_NAMES
    ]
    versions = raw.select(
        "contact_id",
        "calendar_id",
        "appointment_status",
        "title",
        "seq",
        "start_time",
        "end_time",
        "date_added",
        *named(
            appointment_id="id",
            outcome=outcome("appointment_status"),
            amount_paid=expr(f"coalesce({', '.join(amount_exprs)}, 0)"),
        ),
    )
    return get_current_records(versions, "appointment_id")


def payments(raw: DataFrame) -> DataFrame:
    """Return payments of any status. A refund arrives as a new version of its payment."""
    versions = raw.select(
        "contact_id",
        "contact_email",
        "amount",
        "currency",
        "status",
        "provider",
        "seq",
        "entity_type",
        "entity_source_name",
        "created_at",
        "fulfilled_at",
        *named(
            transaction_id=feeds.record_id(feeds.PAYMENTS),
            amount_refunded=zero_if_null("amount_refunded"),
        ),
    )
    return get_current_records(versions, "transaction_id")


def submissions(raw: DataFrame) -> DataFrame:
    """Return all submissions. `form_name` is null for surveys, whose names are in the catalog."""
    url = col("details.event_data.page.url")
    is_chat_widget = expr(
        "details.product_type = 'chat-widget' OR startswith(form_id, 'cwf-')"
    )
    form_name = first_non_empty(
        "details.facebook_form_name",
        "details.last_attribution.form_name",
        trimmed("details.event_data.parent_name"),
        when(is_chat_widget, CHAT_WIDGET_FORM),
    )
    versions = raw.select(
        "kind",
        "contact_id",
        "form_id",
        "email",
        "seq",
        "details.last_attribution.session_source",
        "details.last_attribution.campaign",
        "details.last_attribution.utm_content",
        "details.event_data.event_source",
        "details.event_data.referrer",
        *named(
            submission_id="id",
            form_name=when(~is_survey(), form_name),
            submitted_at="created_at",
            page_url=url,
            page_path=page_path(url),
            url_source=extract_url_parameter(url, "utm_source"),
            url_medium=extract_url_parameter(url, "utm_medium"),
            url_campaign=extract_url_parameter(url, "utm_campaign"),
            url_content=extract_url_parameter(url, "utm_content"),
        ),
    )
    return get_current_records(versions, "submission_id")


def form_submissions(raw: DataFrame) -> DataFrame:
    """Return non-survey submissions, with tombstones for all other records."""
    return submissions(_tombstone_unless(raw, ~is_survey()))


def survey_submissions(raw: DataFrame) -> DataFrame:
    """Return survey submissions, with tombstones for all other records."""
    return submissions(_tombstone_unless(raw, is_survey()))


def is_survey() -> Column:
    return expr("kind = 'survey'")


def _tombstone_unless(raw: DataFrame, condition: Column) -> DataFrame:
    """Tombstone non-matching rows instead of dropping them, since a record may change tables."""
    payload_columns = [name for name in raw.columns if name not in ("id", "seq")]
    return raw.withColumns(
        {name: when(condition, col(name)) for name in payload_columns}
    )


def ad_leads(raw: DataFrame) -> DataFrame:
    """Return ad network leads. Field names vary by form, so they are matched by substring."""

    def get_last_answer(name_predicate: Callable[[Column], Column]) -> Column:
        matching_fields = F.filter(
            "field_data", lambda f: (size(f.answers) > 0) & name_predicate(f["name"])
        )
        return get(try_element_at(matching_fields, lit(-1))["answers"], 0)

    versions = raw.select(
        "ad_id",
        "campaign_id",
        "form_id",
        "seq",
        *named(
            lead_id="id",
            lead_created="created_time",
            email=get_last_answer(lambda name: contains_any(name, "email")),
            phone=get_last_answer(
                lambda name: contains_any(name, "phone") & ~contains_any(name, "email")
            ),
        ),
    )
    return get_current_records(
        versions.withColumn("phone_key", phone_key("phone")), "lead_id"
    )
