"""Attribution signals, aggregated to one row per contact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnotnull, lit, struct, when

from funnelhouse.functions.columns import null_as_false
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.numbers import zero_if_null
from funnelhouse.functions.stages import has_known_stage, in_pipeline
from funnelhouse.functions.text import first_non_empty, contains_any
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike, max_by_period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    join_contact_facts,
    get_preferred_conversation,
    get_latest_submission,
    aggregate_by_contact,
    drop_null_contacts,
)
from funnelhouse.vocabulary import QUERY_HANDLING


@dataclass(frozen=True)
class ExtraSignals:
    """Report-specific signals, computed in the same pass over each feed as the standard ones.

    `form` holds named expressions over the latest submission, `booking` lists appointment columns,
    and `deals` and `payments` hold named per-contact aggregates. `keep` is a SQL predicate that
    retains a contact for a listed period even if the contact is not a lead in that period.
    """

    form: Mapping[str, Column] = field(default_factory=dict)
    booking: Sequence[str] = ()
    deals: Mapping[str, Column] = field(default_factory=dict)
    payments: Mapping[str, Column] = field(default_factory=dict)
    keep: str = "false"


NO_EXTRA_SIGNALS = ExtraSignals()


def get_lead_submissions(wh: Warehouse) -> DataFrame:
    """Return submissions that indicate interest, excluding unnamed and inquiry-logging forms."""
    form_name = col("form_name")
    is_lead_submission = when(form_name.isNull(), col("kind") != "form").otherwise(
        ~form_name.startswith(QUERY_HANDLING)
    )
    return wh.named_submissions.filter(is_lead_submission)


def build_contact_signals(
    wh: Warehouse, periods: PeriodsLike, extras: ExtraSignals = NO_EXTRA_SIGNALS
) -> DataFrame:
    """Join contacts to their latest lead submission, bookings, channel, sales deal and payments.

    `last_booking` is the most recently booked valid appointment. `period_bookings` maps the tag of
    each period in `booking_periods` to the latest one booked within that period.
    """
    # The join to contacts applies any region filter once, after aggregation.
    unfiltered_wh = wh.whole
    latest_submissions = get_latest_submission(
        get_lead_submissions(unfiltered_wh).withColumns(dict(extras.form)),
        "submission_id",
        "submitted_at",
        "form_name",
        "url_campaign",
        *extras.form,
        "event_source AS form_source",
        "campaign AS form_campaign",
    )
    payers = aggregate_by_contact(
        unfiltered_wh.succeeded_payments, has_paid=lit(True), **extras.payments
    )
    bookings = _aggregate_bookings(unfiltered_wh, periods, extras.booking)
    deals = _aggregate_deals(unfiltered_wh, extras.deals)
    return join_contact_facts(
        wh.contacts,
        latest_submissions,
        bookings,
        get_preferred_conversation(unfiltered_wh),
        deals,
        payers,
    ).withColumns(
        {
            "campaign": first_non_empty(
                "form_campaign", "url_campaign", "attribution_campaign"
            ),
            "has_appointment": isnotnull("walked_in"),
            **{
                name: null_as_false(name)
                for name in ("walked_in", "is_query_only", "has_paid")
            },
            **{name: col(f"deal.{name}") for name in DEAL_STATE_COLUMNS},
            "n_opps": zero_if_null("n_opps"),
        }
    )


def _aggregate_bookings(
    wh: Warehouse, periods: PeriodsLike, extra_columns: Sequence[str]
) -> DataFrame:
    base_columns = (
        "date_added",
        "appointment_id",
        "calendar_id",
        "outcome",
        "start_time",
    )
    booking = struct(*base_columns, *extra_columns)
    bookings = max_by_period(
        drop_null_contacts(wh.valid_appointments),
        "contact_id",
        local_day("date_added"),
        periods,
        booking,
        last_booking=booking,
        walked_in=null_as_false(contains_any("title", "walk-in", "walk in")),
    )
    return bookings.withColumnsRenamed(
        {"by_tag": "period_bookings", "periods": "booking_periods"}
    )


def _aggregate_deals(
    wh: Warehouse, extra_aggregates: Mapping[str, Column]
) -> DataFrame:
    in_inquiry_pipeline = in_pipeline(QUERY_HANDLING)
    deal = struct("updated_at", "opportunity_id", *DEAL_STATE_COLUMNS)
    return aggregate_by_contact(
        wh.deals,
        deal=F.max(when(has_known_stage() & ~null_as_false(in_inquiry_pipeline), deal)),
        n_opps=count("*"),
        first_deal_at=F.min("created_at"),
        is_query_only=bool_and(in_inquiry_pipeline),
        **extra_aggregates,
    )


def contact_signals(wh: Warehouse) -> DataFrame:
    """Return each contact's signals from forms, conversations, deals, appointments and payments."""
    return build_contact_signals(wh, {}).select(
        "contact_id",
        "submission_id",
        "submitted_at",
        "form_source",
        "form_campaign",
        "campaign",
        "channel",
        *DEAL_STATE_COLUMNS,
        "n_opps",
        "has_paid",
        "has_appointment",
        "walked_in",
    )
