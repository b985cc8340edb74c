"""Build change tables for updating the source labels stored in the CRM.

These jobs only stage the changes. The CRM client reads them from the store.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from funnelhouse.functions.columns import case_when, null_as_false, named
from funnelhouse.functions.numbers import zero_if_null
from funnelhouse.functions.text import is_non_empty, non_empty
from funnelhouse.functions.tracking import submission_label
from funnelhouse.jobs.loading.scopes import IncrementalScope
from funnelhouse.model.crm import is_survey
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.skew import salted_join
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    join_contact_facts,
    get_latest_appointment,
    get_latest_submission,
    aggregate_by_contact,
)
from funnelhouse.sources.layout import TableSpec
from funnelhouse.sources.store import Store

log = logging.getLogger(__name__)

# Labels that identify a traffic channel but no campaign or form.
GENERIC_LABELS = (
    "Social media",
    "Paid Social",
    "Direct traffic",
    "Organic Search",
    "Referral",
    "Email",
    "SMS",
    "Direct",
)

SOURCE_UPDATES = TableSpec(
    name="out_source_updates",
    key=("target", "target_id"),
    columns="target string, target_id string, contact_id string, latest_source string",
)
SOURCE_CORRECTIONS = TableSpec(
    name="out_source_corrections",
    key=("contact_id",),
    columns="""contact_id string, stored_value string, new_value string, basis string,
        action string, opportunities bigint""",
)
CORRECTIONS_CHECKPOINT = TableSpec(
    name="log_source_corrections",
    key=("contact_id",),
    columns="contact_id string, action string",
)

# Marker stored on the checkpoint table while a backfill is in progress.
_IN_PROGRESS_MARK = (1,)


def build_source_updates(wh: Warehouse, period: Period) -> DataFrame:
    """Build updates for each contact and its deals from its latest form label in the period."""
    labels_df = _get_latest_form_labels(
        wh, wh.forms.filter(period.has_utc("submitted_at"))
    ).dropna()
    deals_df = salted_join(
        wh.opportunities, labels_df, "contact_id", spread_by="opportunity_id"
    )
    update_exprs = ("contact_id", "form_label AS latest_source")
    return labels_df.selectExpr(
        "'contact' AS target", "contact_id AS target_id", *update_exprs
    ).union(deals_df.selectExpr("'opportunity'", "opportunity_id", *update_exprs))


def build_source_corrections(wh: Warehouse) -> DataFrame:
    """Build corrections for contacts whose stored source label is missing, generic or stale.

    A specific form label overrides any stored value. Survey and calendar names are weaker signals
    and only replace missing or generic labels.
    """
    contacts_df = join_contact_facts(
        wh.contacts,
        _get_latest_form_labels(wh, wh.forms),
        get_latest_submission(
            wh.named_submissions.filter(is_survey()), "form_name AS survey_name"
        ),
        wh.catalog.with_calendar_name(
            get_latest_appointment(wh.appointments, "calendar_id")
        ),
        aggregate_by_contact(wh.opportunities, deals=count("*")),
    )

    def build_candidate(basis: str, value_col: str) -> Column:
        return struct(*named(new_value=value_col, basis=lit(basis)))

    stored_source = col("stored_source")
    is_null_or_generic = ~_is_specific(stored_source)
    best_candidate = case_when(
        [
            (_is_specific(col("form_label")), build_candidate("form", "form_label")),
            (
                is_null_or_generic & is_non_empty("survey_name"),
                build_candidate("survey", "survey_name"),
            ),
            (
                is_null_or_generic & is_non_empty("calendar_name"),
                build_candidate("appointment", "calendar_name"),
            ),
        ]
    )
    action = case_when(
        [(stored_source.isNull(), "new"), (is_null_or_generic, "overwrite_generic")],
        "overwrite_real",
    )
    corrections_df = contacts_df.withColumn("best", best_candidate).select(
        "contact_id",
        stored_source.alias("stored_value"),
        "best.*",
        *named(action=action, opportunities=zero_if_null("deals")),
    )
    return corrections_df.filter(
        "new_value IS NOT NULL AND NOT new_value <=> stored_value"
    )


def sync_sources(wh: Warehouse, store: Store, period: Period) -> DataFrame:
    """Overwrite the change table with `build_source_updates` and return its contents."""
    table = store.table(SOURCE_UPDATES)
    table.replace(build_source_updates(wh, period), mark=(period.until.toordinal(),))
    return table.read()


def get_sync_period(store: Store, today: date) -> Period:
    """Return a period ending `today` that overlaps the last sync, however long ago it ran."""
    sync_dates = map(date.fromordinal, store.table(SOURCE_UPDATES).mark)
    return Period(IncrementalScope(min([today, *sync_dates])).since, today)


def backfill_sources(wh: Warehouse, store: Store) -> DataFrame:
    """Write `build_source_corrections` to the change table and checkpoint processed contacts.

    After an interruption, the next call skips checkpointed contacts and produces the same table.
    A completed backfill clears the in-progress marker, so the next one re-evaluates every contact.
    """
    change_table = store.table(SOURCE_CORRECTIONS)
    checkpoint = store.table(CORRECTIONS_CHECKPOINT)
    if checkpoint.mark == _IN_PROGRESS_MARK:
        change_table.upsert(
            build_source_corrections(wh).join(
                checkpoint.read(), "contact_id", "left_anti"
            )
        )
        checkpoint.upsert(change_table.last_write(), _IN_PROGRESS_MARK)
    else:
        change_table.replace(build_source_corrections(wh))
        checkpoint.replace(change_table.read(), _IN_PROGRESS_MARK)
    for action, contact_count in checkpoint.read().groupBy("action").count().collect():
        log.info("Source backfill: %d contacts with action %s", contact_count, action)
    checkpoint.replace(checkpoint.read())
    return change_table.read()


def _get_latest_form_labels(wh: Warehouse, forms_df: DataFrame) -> DataFrame:
    """Return each contact's latest `form_label`, preferring the form name to a generic label."""
    latest_df = get_latest_submission(
        forms_df.withColumn("label", submission_label()), "label", "form_id"
    )
    label = col("label")
    resolved_label = coalesce(
        when(_is_specific(label), label), non_empty("listed_name"), label
    )
    enriched_df = wh.catalog.with_name(latest_df, "form", "form_id", "listed_name")
    return enriched_df.select("contact_id", resolved_label.alias("form_label"))


def _is_specific(label: Column) -> Column:
    return null_as_false(~label.isin(*GENERIC_LABELS))
