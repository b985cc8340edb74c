"""Transform raw contacts into the contact and tag tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, transform, when

from funnelhouse.functions.classes import source_class
from funnelhouse.functions.columns import named
from funnelhouse.functions.identity import phone_key
from funnelhouse.functions.text import trimmed
from funnelhouse.functions.tracking import is_organic_medium
from funnelhouse.model.catalog import Catalog
from funnelhouse.model.crm import explode_current_children
from funnelhouse.operators.latest import get_current_records

# In priority order: a custom field is assigned to the first topic that its key contains.
FIELD_TOPICS = ("utm_source", "utm_medium", "utm_campaign", "visa")

_FIELD_KEY = "coalesce(field_keys[field.id], lower(field.id))"

_FOLLOW_UP_LEVEL = """array_max(transform(
    regexp_extract_all(lower(array_join(tags, ' ')), 'follow-up-([0-9]+)'),
    level -> try_cast(level AS int)))"""


def contacts(raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Return current contacts with first- and last-touch attribution and custom fields."""
    enriched_contacts = raw.withColumn("field_keys", catalog.field_keys()).selectExpr(
        "*",
        "try_element_at(attributions, 1) AS first",
        "try_element_at(attributions, -1) AS latest",
    )

    # The booking page records a click on the business listing only in a custom field.
    custom_medium = _custom_field_value("utm_medium")
    organic_medium = when(is_organic_medium(custom_medium), custom_medium)
    touch_columns = {}
    for touch in ("first", "latest"):
        medium = _first_touch_field_value(f"{touch}.medium", f"{touch}.utm_medium")
        touch_columns[f"{touch}_source"] = _first_touch_field_value(
            f"{touch}.utm_session_source", f"{touch}.source"
        )
        touch_columns[f"{touch}_medium"] = coalesce(organic_medium, medium)
        touch_columns[f"{touch}_form"] = _first_touch_field_value(
            f"{touch}.form_name", f"{touch}.form"
        )
    campaign = _first_touch_field_value(
        "latest.utm_campaign", "first.utm_campaign", "latest.campaign", "first.campaign"
    )

    versions = enriched_contacts.select(
        col("id").alias("contact_id"),
        "contact_name",
        "email",
        "phone",
        "date_added",
        "date_updated",
        "source",
        "assigned_to",
        "country",
        "city",
        "seq",
        *named(
            phone_key=phone_key("phone"),
            source_class=source_class("source"),
            **touch_columns,
            attribution_campaign=coalesce(
                campaign, _custom_field_value("utm_campaign")
            ),
            visa_type=_custom_field_value("visa"),
            stored_source=_custom_field_value("latest_source"),
            declared_source=_custom_field_value("lead_source"),
            follow_up_level=expr(_FOLLOW_UP_LEVEL),
        ),
    )
    return get_current_records(versions, "contact_id")


def tags(raw: DataFrame) -> DataFrame:
    """Return each current contact's distinct tags, trimmed and lowercased."""
    normalised_tags = transform("tags", lambda tag: lower(trimmed(tag)))
    return explode_current_children(raw, "contact_id", normalised_tags, "tag")


def _first_touch_field_value(*fields: str) -> Column:
    """Return the first non-empty value among the given attribution fields."""
    return expr(
        "coalesce({})".format(", ".join(f"nullif({field}, '')" for field in fields))
    )


def _custom_field_value(topic: str) -> Column:
    """Return the last non-empty value among the custom fields that match `topic`."""
    excluded_topics = (
        FIELD_TOPICS[: FIELD_TOPICS.index(topic)] if topic in FIELD_TOPICS else ()
    )
    matches_topic = " AND NOT ".join(
        f"contains({_FIELD_KEY}, '{keyword}')" for keyword in (topic, *excluded_topics)
    )
    value = "coalesce(field.value, field.field_value)"
    merge_lambda = (
        f"(kept, field) -> IF({value} != '' AND {matches_topic}, {value}, kept)"
    )
    return expr(f"aggregate(custom_fields, string(NULL), {merge_lambda})")
