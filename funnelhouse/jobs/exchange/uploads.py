"""Process uploaded lists and reports, given as lines from `get_latest_sheet_lines` or `read_sheets`."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    get,
    lit,
    lower,
    min_by,
    regexp_substr,
    translate,
    when,
    xxhash64,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import (
    prevent_inlining,
    any_row_matches,
    case_when,
    null_as_false,
    named,
)
from funnelhouse.functions.numbers import to_money, zero_if_null, safe_divide
from funnelhouse.functions.stages import is_enrolled
from funnelhouse.functions.text import fill_null, trimmed
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.operators.skew import salted_join
from funnelhouse.periods import Period
from funnelhouse.plans.leads.attribution import source_group
from funnelhouse.plans.leads.detail import social_platform
from funnelhouse.plans.leads.ladders import by_complete_ladder
from funnelhouse.plans.per_contact import (
    join_contact_facts,
    aggregate_payment_history,
    aggregate_by_contact,
)
from funnelhouse.session import cut_lineage
from funnelhouse.sources import sheets
from funnelhouse.sources.exports import export
from funnelhouse.sources.sheets import LIST_FIELDS

log = logging.getLogger(__name__)

NOT_FOUND = "Not found"

_PLAIN_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"


def reconcile_lists(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Return one row per file and email, with its listed owner and latest matching CRM contact."""
    entries = sheets.parse_sheet_rows(lines, LIST_FIELDS).withColumns(
        {"email": lower(trimmed("email")), "owner": trimmed("owner")}
    )
    listed_emails = (
        entries.filter("email != ''")
        .groupBy("file_name", "email")
        .agg(
            min_by("owner", "line_no").alias("owner"),
            expr("min(lower(owner)) != max(lower(owner)) AS owner_conflict"),
        )
    )

    contacts_by_email = wh.contacts.groupBy(lower("email").alias("email")).agg(
        F.count("*").alias("matches"),
        expr("max((date_added, contact_id)).contact_id AS contact_id"),
    )
    deals = aggregate_by_contact(
        wh.deals,
        stage_name=expr("max((created_at, opportunity_id, stage_name)).stage_name"),
        has_coe=any_row_matches(is_enrolled()),
    )
    contact_facts = join_contact_facts(
        contacts_by_email, deals, aggregate_payment_history(wh)
    )
    return salted_join(
        listed_emails, contact_facts, "email", spread_by="file_name", how="left"
    ).select(
        "file_name",
        "email",
        "owner",
        "owner_conflict",
        zero_if_null("matches").alias("matches"),
        "contact_id",
        "stage_name",
        *named(
            total_payment=to_money("total_payment"), has_coe=null_as_false("has_coe")
        ),
    )


def export_reconciliation(wh: Warehouse, lines: DataFrame, path: str) -> DataFrame:
    """Export `reconcile_lists` to CSV, log conflict and unmatched counts, and return the rows."""
    reconciled = cut_lineage(reconcile_lists(wh, lines))
    export(reconciled, path, "csv")
    totals = reconciled.selectExpr(
        "count(*)", "count_if(owner_conflict)", "count_if(matches = 0)"
    )
    log.info(
        "Of %d listed e-mails, %d have several owners and %d were not found",
        *totals.first(),
    )
    return reconciled


def lists_with_sources(wh: Warehouse, lines: DataFrame, period: Period) -> DataFrame:
    """Enrich each list row with the source of the latest lead in `period` with the same email.

    Adds the lead's `contact_id` and `lead_source`, the source's scorecard `bucket`, and the
    `platform` for social leads and inquiries. `address` is the normalised email used as join key.
    """
    source = col("lead_source")
    platform = case_when(
        [
            (source.isin(V.PAID_SOCIAL, V.SOCIAL_MEDIA), social_platform()),
            (source == V.QUERIES, col("query_channel")),
        ]
    )
    leads = by_complete_ladder(wh, period.alone()).select(
        "contact_id",
        "date_added",
        source,
        *named(address=lower("email"), platform=platform),
    )
    latest_leads = latest_per_key(
        leads.filter("address != ''"), ["address"], "date_added", "contact_id"
    )

    entries = sheets.parse_sheet_rows(lines, LIST_FIELDS).withColumns(
        {
            "address": lower(trimmed("email")),
            "line_no": (col("line_no") + 1).cast("long"),
            "line_id": xxhash64("file_name", "line_no"),
        }
    )
    enriched = salted_join(
        entries, latest_leads, "address", spread_by="line_id", how="left"
    )
    bucket = when(source.isin(NOT_FOUND, V.NO_ACTIVITY, V.QUERIES), source)
    return (
        enriched.withColumn("lead_source", fill_null(source, NOT_FOUND))
        .withColumn("bucket", bucket.otherwise(source_group()))
        .drop("line_id", "date_added")
    )


def export_list_sources(
    wh: Warehouse, lines: DataFrame, period: Period, output_dir: str
) -> DataFrame:
    """Export `lists_with_sources` and the unmatched emails to CSV, and log row counts per bucket."""
    enriched = cut_lineage(lists_with_sources(wh, lines, period))
    key_cols = ("file_name", "line_no")
    attribution_cols = ("bucket", "platform")
    lists = enriched.select(
        *key_cols, *LIST_FIELDS, col("lead_source").alias("source"), *attribution_cols
    )
    export(lists.sort(*key_cols), f"{output_dir}/lists", "csv")
    unmatched = enriched.filter("contact_id IS NULL AND address != ''").selectExpr(
        "address AS email"
    )
    export(unmatched.distinct(), f"{output_dir}/not_found", "csv")
    for bucket, count in enriched.groupBy("bucket").count().collect():
        log.info("Listed people: %d lines in bucket %s", count, bucket)
    return enriched.selectExpr(
        *key_cols, "address AS email", "contact_id", "lead_source", *attribution_cols
    )


def unpivot_reports(lines: DataFrame) -> DataFrame:
    """Unpivot wide reports to one row per metric and period, with each metric `rebased` to 100.

    Reports whose first header cell is 'Period' have one line per period; others, one per metric.
    """
    cells = (
        sheets.parse_report_rows(cut_lineage(lines))
        .selectExpr(
            "*", "header[0] = 'Period' AS lists_periods", "cells[0] AS line_label"
        )
        .selectExpr("*", "posexplode(cells) AS (column_no, cell)")
        .filter("column_no > 0")
        .withColumn("column_label", get("header", "column_no"))
    )

    def select_by_orientation(period_rows_expr: str, metric_rows_expr: str) -> Column:
        return expr(f"IF(lists_periods, {period_rows_expr}, {metric_rows_expr})")

    cleaned_cell = trimmed(translate("cell", ",$%", ""))
    numeric_text = regexp_substr(cleaned_cell, lit(_PLAIN_NUMBER))
    amounts = cells.select(
        "file_name",
        *named(
            metric_no=select_by_orientation("column_no", "int(line_no)"),
            period_no=select_by_orientation("int(line_no)", "column_no"),
            metric=select_by_orientation("column_label", "line_label"),
            period=select_by_orientation("line_label", "column_label"),
            amount=prevent_inlining(numeric_text.cast("double")),
        ),
    ).filter("amount IS NOT NULL")

    baseline = first("amount").over(
        Window.partitionBy("file_name", "metric_no").orderBy("period_no")
    )
    return amounts.withColumn(
        "rebased", coalesce(safe_divide(col("amount") * 100, baseline), "amount")
    )
