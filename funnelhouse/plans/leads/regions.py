"""The regional lead scorecard and its breakdown, using the complete attribution rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import REGIONS, region
from funnelhouse.functions.columns import explode_distinct, named
from funnelhouse.functions.numbers import converted, zero_if_null, safe_divide
from funnelhouse.functions.stages import has_status
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import (
    PeriodsLike,
    build_period_rows,
    get_bounding_period,
    tag_periods,
)
from funnelhouse.operators.totals import (
    sum_by_key,
    explode_with_total,
    explode_labels,
    stack,
    with_totals,
)
from funnelhouse.plans.leads.attribution import (
    SOURCE_GROUPS,
    aggregate_headline_leads,
    aggregate_leads,
    source_group,
)
from funnelhouse.plans.leads.detail import lead_metric_columns
from funnelhouse.plans.leads.ladders import by_complete_ladder
from funnelhouse.plans.revenue.origins import attribute_conversions

SCORECARD_GROUPS = {**SOURCE_GROUPS, "Paid Search": SOURCE_GROUPS[V.PAID_SOCIAL]}
BREAKDOWN_GROUPS = {**SOURCE_GROUPS, V.PAID_SOCIAL: V.PAID_SOCIAL}

# Columns required from the tables shared by the lead, conversion and campaign lookup plans.
_SHARED_COLUMNS = {
    "contacts": """contact_id contact_name email date_added city source source_class first_source
        first_medium latest_source latest_medium attribution_campaign stored_source
        declared_source""",
    "submissions": """submission_id contact_id kind form_id form_name submitted_at campaign
        event_source referrer url_source url_medium url_campaign""",
    "conversations": "conversation_id contact_id channel last_message_type last_message_at",
    "opportunities": """opportunity_id contact_id pipeline_id stage_id status created_at updated_at
        last_stage_change_at last_status_change_at""",
    "ad_daily": "account_id campaign_name seq",
    "ad_windows": "account_id campaign_name seq",
}


def regional_lead_scorecard(
    wh: Warehouse, periods: PeriodsLike, today: date, exchange_rate: Decimal
) -> DataFrame:
    """Aggregate headline leads, conversions and cost by period, region and source.

    Contacts are assigned to a region by city, and spend by ad account name.
    Inquiries, spend and cost per lead are populated only in each region's total row.
    """
    metric_names = list(lead_metric_columns(today))
    totals = _aggregate_by_region(wh.sharing(**_SHARED_COLUMNS), periods, today)
    is_total = col("source_group") == V.TOTAL
    spend = when(is_total, converted("spend", exchange_rate))
    region_total_leads = F.max("leads").over(Window.partitionBy("tag", "region"))
    return totals.select(
        "tag",
        "region",
        "source_group",
        *metric_names,
        "conversions",
        *named(
            booking_rate=zero_if_null(safe_divide("booked", "leads")),
            show_rate=zero_if_null(safe_divide("showed", "booked")),
            lead_share=zero_if_null(safe_divide("leads", region_total_leads)),
            queries=when(is_total, col("queries")),
            ad_spend=spend,
            blended_cpl=safe_divide(spend, "leads"),
        ),
    )


def lead_breakdown(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Count scorecard leads by source and booked leads by consultant, per period, with totals."""
    metrics = {
        "leads": lit(True),
        "lost_leads": has_status("lost"),
        "booked": "booked",
        "showed": "showed",
    }
    sections = {
        "source": source_group(groups=BREAKDOWN_GROUPS),
        "consultant": col("consultant_id"),
    }
    leads = wh.catalog.with_consultant(by_complete_ladder(wh, periods)).withColumns(
        sections
    )
    counts = (
        aggregate_headline_leads(wh, leads, ["tag", *sections], **metrics)
        .unpivot(["tag", *metrics], list(sections), "section", "label")
        .dropna(subset="label")
    )
    period_tags = build_period_rows(wh.spark, periods).select("tag")
    consultant_ids = (
        wh.catalog.consultants().agg(collect_list("consultant_id")).scalar()
    )
    dimension_spine = stack(
        period_tags.withColumn("section", explode_labels(sections)),
        period_tags.withColumns(
            {"section": lit("consultant"), "label": explode(consultant_ids)}
        ),
    )
    total_leads = F.max("leads").over(Window.partitionBy("tag"))
    rollup = with_totals(
        stack(counts, dimension_spine), ["label"], V.TOTAL, per=["tag", "section"]
    )
    totals = rollup.dropna(subset="label").drop("level")
    return totals.withColumn("lead_share", safe_divide("leads", total_leads))


def _aggregate_by_region(wh: Warehouse, periods: PeriodsLike, today: date) -> DataFrame:
    """Return zero-filled sums by `tag`, `region` and `source_group`, with per-period subtotals."""

    def with_region_and_source_group(df: DataFrame, source_col: str) -> DataFrame:
        group = source_group(source_col, SCORECARD_GROUPS)
        return df.withColumns({"region": region("city"), "source_group": group})

    keys = ["tag", "region", "source_group"]
    metrics = lead_metric_columns(today)
    leads = with_region_and_source_group(by_complete_ladder(wh, periods), "lead_source")
    counts = aggregate_leads(
        wh, leads, keys, queries=col("lead_source") == V.QUERIES, **metrics
    )
    headline_metrics = (
        when(col("is_headline"), col(name)).alias(name) for name in metrics
    )
    funnel_counts = stack(
        counts.select(*keys, "queries", *headline_metrics),
        with_region_and_source_group(
            attribute_conversions(wh, periods), "source"
        ).selectExpr(*keys, "true AS conversions"),
    )
    funnel_counts = funnel_counts.withColumn(
        "region", explode_with_total("region", V.ALL)
    )

    account = col("account_label")
    ads = tag_periods(wh.ad_days(get_bounding_period(periods)), "report_date", periods)
    spend = wh.catalog.with_account_label(ads).select(
        "tag",
        "spend",
        lit(V.TOTAL).alias("source_group"),
        explode_distinct(lit(V.ALL), when(account.isin(*REGIONS), account)).alias(
            "region"
        ),
    )
    dimension_spine = (
        build_period_rows(wh.spark, periods)
        .select("tag", explode_labels([*REGIONS, V.ALL]).alias("region"))
        .withColumn(
            "source_group", explode_labels([*SOURCE_GROUPS.values(), V.OTHERS, V.TOTAL])
        )
    )
    exploded_counts = funnel_counts.withColumn(
        "source_group", explode_with_total("source_group", V.TOTAL)
    )
    return sum_by_key(keys, dimension_spine, exploded_counts, spend)
