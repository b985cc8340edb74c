"""Contact-grain facts (one row per contact) used to build most reports.

Any feed can be skewed by a single contact, such as an auto-responder. Every fact here is
aggregated map-side before the shuffle, and joins between them are one-to-one and reuse their
shared partitioning. Facts used only to enrich other rows are not filtered by region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, lit, when

from funnelhouse.functions.columns import null_as_false, named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.numbers import to_money
from funnelhouse.functions.stages import has_known_stage
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.periods import Period

DEAL_STATE_COLUMNS = ("pipeline_name", "stage_name", "status")

# Channels that identify a contact's source, in descending order of priority.
SOCIAL_CHANNELS = ("Facebook", "Instagram", "WhatsApp", "TikTok")
PLATFORM_CHANNELS = (*SOCIAL_CHANNELS, "Google Business")


def aggregate_by_contact(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates per contact, excluding rows with a null `contact_id`."""
    return drop_null_contacts(rows).groupBy("contact_id").agg(*named(**aggregates))


def drop_null_contacts(rows: DataFrame) -> DataFrame:
    return rows.filter("contact_id IS NOT NULL")


def filter_known_contacts(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Keep rows whose contact exists in the contact table. Aggregate `rows` per contact first."""
    return rows.join(wh.contact_ids, "contact_id", "left_semi")


def join_contact_facts(rows: DataFrame, *facts: DataFrame) -> DataFrame:
    """Left join per-contact facts on `contact_id`, leaving nulls for unmatched contacts."""
    for fact in facts:
        rows = rows.join(fact, "contact_id", "left")
    return rows


def _get_latest_per_contact(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    latest = latest_per_key(drop_null_contacts(rows), ["contact_id"], *order_by)
    return latest.selectExpr("contact_id", *columns)


def get_latest_submission(submissions: DataFrame, *columns: str) -> DataFrame:
    """Select columns or SQL expressions from each contact's latest submission."""
    return _get_latest_per_contact(
        submissions, ("submitted_at", "submission_id"), columns
    )


def get_latest_appointment(appointments: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each contact's latest appointment by start time, even a future one."""
    return _get_latest_per_contact(
        appointments, ("start_time", "appointment_id"), columns
    )


def get_last_created_deal(deals: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each contact's most recently created deal."""
    return _get_latest_per_contact(deals, ("created_at", "opportunity_id"), columns)


def get_last_updated_deal(deals: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each contact's most recently updated deal with a known stage."""
    return _get_latest_per_contact(
        deals.filter(has_known_stage()), ("updated_at", "opportunity_id"), columns
    )


def get_preferred_conversation(
    wh: Warehouse, preferred_channels: Sequence[str] = SOCIAL_CHANNELS
) -> DataFrame:
    """Return `channel` and `last_message_type` per contact, by channel priority, then recency."""
    preference = array_position(lit(list(reversed(preferred_channels))), col("channel"))
    conversations = wh.conversations.withColumn("preference", preference)
    order_by = ("preference", "last_message_at", "conversation_id")
    return _get_latest_per_contact(
        conversations, order_by, ("channel", "last_message_type")
    )


def aggregate_submission_history(
    wh: Warehouse, **extra_aggregates: Column
) -> DataFrame:
    """Compute each contact's all-time `submissions` count and `last_submitted_at`."""
    base_aggregates = {
        "submissions": count("*"),
        "last_submitted_at": F.max("submitted_at"),
    }
    return aggregate_by_contact(
        wh.whole.submissions, **base_aggregates, **extra_aggregates
    )


def aggregate_payment_history(wh: Warehouse) -> DataFrame:
    """Compute each contact's net `total_payment` and `first_paid_at` from successful payments."""
    payments = wh.whole.succeeded_payments
    return aggregate_by_contact(
        payments,
        total_payment=to_money(F.sum("net")),
        first_paid_at=F.min("created_at"),
    )


def get_recent_leads(
    wh: Warehouse, period: Period, **submission_aggregates: Column
) -> DataFrame:
    """Return contacts whose creation or latest submission falls in the period, by local date.

    Adds the `aggregate_submission_history` columns, `lead_date`, `is_created`, `is_revived` and
    any extra `submission_aggregates`.
    """
    added_date = local_day("date_added")
    submitted_date = local_day("last_submitted_at")
    is_created = null_as_false(period.has_local("date_added"))
    is_resubmitted = null_as_false(period.has_local("last_submitted_at"))
    history = aggregate_submission_history(wh, **submission_aggregates)
    leads = join_contact_facts(wh.contacts, history).filter(is_created | is_resubmitted)
    return leads.withColumns(
        {
            "lead_date": when(is_created, added_date).otherwise(submitted_date),
            "is_created": is_created,
            "is_revived": is_resubmitted & ~null_as_false(added_date >= period.since),
        }
    )


def with_owner(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Add the `owner` name from the deal's `owner_id`, falling back to the contact's `assigned_to`."""
    rows = wh.catalog.with_user_name(rows, "owner_id", "deal_owner")
    rows = wh.catalog.with_user_name(rows, "assigned_to", "contact_owner")
    return rows.withColumn("owner", coalesce("deal_owner", "contact_owner"))
