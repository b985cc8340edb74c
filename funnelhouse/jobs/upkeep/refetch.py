"""Identify contacts that the next pull should refetch individually."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import ColumnLike, as_column, named
from funnelhouse.functions.dates import start_of_day
from funnelhouse.functions.stages import in_pipeline
from funnelhouse.jobs.loading.scopes import OVERLAP_DAYS
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.sources.layout import TableSpec
from funnelhouse.sources.store import Store

REFETCH_LIST = TableSpec(
    name="out_contact_refetch",
    key=("reason", "contact_id"),
    columns="reason string, contact_id string, uses bigint",
)

# The pipelines whose stage history the reports depend on.
TRACKED_PIPELINES = (V.EDUCATION, V.ADMISSION, V.VISA_SERVICE)


def contacts_to_refetch(
    wh: Warehouse,
    today: date,
    missing_days: int = 30,
    stage_change_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Return one row per `reason` and contact, with the count of triggering records (`uses`).

    'missing_contact': a recent record references a contact that is not in the contact feed.
    'stage_harvest': a deal changed recently but none of its contact's conversations did, so the
    logged stage change has not been pulled.
    """

    def is_within_days(days: int, time_col: ColumnLike) -> Column:
        return as_column(time_col) >= start_of_day(today - timedelta(days=days))

    def select_recent(
        df: DataFrame, time_col: ColumnLike, **stage_conditions: Column
    ) -> DataFrame:
        in_stage_window = is_within_days(stage_change_days, time_col)
        flags = {
            name: condition & in_stage_window
            for name, condition in stage_conditions.items()
        }
        return df.filter(
            is_within_days(max(missing_days, stage_change_days), time_col)
        ).select(
            "contact_id",
            *named(mentions=is_within_days(missing_days, time_col), **flags),
        )

    last_modified_at = greatest("created_at", "updated_at")
    activity_df = sum_by_key(
        ["contact_id"],
        wh.contact_ids.withColumn("known", lit(True)),
        select_recent(
            wh.deals, last_modified_at, moves=in_pipeline(*TRACKED_PIPELINES)
        ),
        select_recent(wh.conversations, "last_message_at", threads=lit(True)),
        select_recent(wh.appointments, "date_added"),
        select_recent(wh.submissions, "submitted_at"),
        select_recent(wh.payments, "created_at"),
    )
    reason_cols = named(
        missing_contact=expr("IF(known = 0, mentions, 0)"),
        stage_harvest=expr("IF(threads = 0, moves, 0)"),
    )
    return (
        activity_df.unpivot("contact_id", reason_cols, "reason", "uses")
        .filter("contact_id != '' AND uses > 0")
        .select("reason", "contact_id", "uses")
    )


def write_refetch_list(wh: Warehouse, store: Store, today: date) -> DataFrame:
    """Overwrite the refetch table with `contacts_to_refetch` and return its contents."""
    table = store.table(REFETCH_LIST)
    table.replace(contacts_to_refetch(wh, today))
    return table.read()
