"""Spend, clicks and leads as reported by the ad network."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import named
from funnelhouse.functions.numbers import converted, to_money, safe_divide
from funnelhouse.functions.text import fill_null
from funnelhouse.model.ads import mark_latest_windows
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike, get_bounding_period, tag_periods
from funnelhouse.operators.totals import sum_by_key, single_row_df, with_totals
from funnelhouse.periods import Period

# Campaign objectives that count as lead generation.
LEAD_OBJECTIVES = (
    "OUTCOME_LEADS",
    "LEAD_GENERATION",
    "OUTCOME_SALES",
    "CONVERSIONS",
    "LEADS",
)

LEAD_TYPES = (
    "form_leads",
    "pixel_leads",
    "pixel_custom",
    "messenger_leads",
    "call_leads",
)

_METRIC_EXPRS = ("spend", "impressions", "clicks", "result_leads AS leads")


def _with_labels(wh: Warehouse, df: DataFrame) -> DataFrame:
    labelled_df = wh.catalog.with_account_label(df)
    return labelled_df.withColumns(
        {name: fill_null(name, V.NONE) for name in ("account_label", "campaign_name")}
    )


def _with_rates(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumns(
        {
            "spend": to_money("spend"),
            "ctr": safe_divide("clicks", "impressions"),
            "cpl": safe_divide("spend", "leads"),
        }
    )


def ad_scorecard(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Return delivery metrics per period and account, overall and for lead-objective campaigns."""
    has_lead_objective = col("objective").isin(*LEAD_OBJECTIVES)
    daily_df = tag_periods(
        wh.ad_days(get_bounding_period(periods)), "report_date", periods
    )
    metrics_df = _with_labels(wh, daily_df).select(
        "tag",
        "account_label",
        "spend",
        "impressions",
        "clicks",
        *named(
            leads="result_leads",
            objective_spend=when(has_lead_objective, col("spend")),
            objective_leads=when(has_lead_objective, col("result_leads")),
        ),
    )
    return _with_rates(
        with_totals(metrics_df, ["account_label"], V.ALL, per=["tag"])
    ).select(
        "tag",
        "account_label",
        "spend",
        "impressions",
        "clicks",
        "leads",
        "ctr",
        "cpl",
        *named(
            objective_spend=to_money("objective_spend"),
            objective_leads="objective_leads",
            objective_cpl=safe_divide("objective_spend", "objective_leads"),
        ),
    )


def ad_daily_trend(wh: Warehouse, period: Period) -> DataFrame:
    """Return delivery metrics and cost per lead for each day and account."""
    keys = ["report_date", "account_label"]
    daily_df = _with_labels(wh, wh.ad_days(period))
    return _with_rates(sum_by_key(keys, daily_df.selectExpr(*keys, *_METRIC_EXPRS)))


def ad_campaign_metrics(wh: Warehouse, period: Period) -> DataFrame:
    """Return delivery metrics per campaign. `leads` counts results; `total_leads` counts all lead actions."""
    keys = ["account_label", "campaign_name"]
    daily_df = _with_labels(wh, wh.ad_days(period))
    return _with_rates(
        sum_by_key(keys, daily_df.selectExpr(*keys, *_METRIC_EXPRS, "total_leads"))
    )


def ad_lead_type_mix(wh: Warehouse) -> DataFrame:
    """Count leads by type for each campaign with leads, using only its latest pull window."""
    keys = ["account_label", "campaign_name"]
    latest_df = _with_labels(wh, mark_latest_windows(wh.ad_windows).filter("is_latest"))
    totals_df = sum_by_key(keys, latest_df.select(*keys, *LEAD_TYPES, "total_leads"))
    return totals_df.filter(sum(map(col, LEAD_TYPES)) > 0)


def ad_spend_report(wh: Warehouse, period: Period, exchange_rate: Decimal) -> DataFrame:
    """Return spend in local currency by campaign, by day, by account and in total."""

    def build_group_key(
        level: str, account: Column | str, item: Column | str
    ) -> Column:
        return struct(*named(level=lit(level), account_label=account, item=item))

    all_label = lit(V.ALL_PLACEHOLDER)
    total_key = build_group_key("total", all_label, all_label)
    group_keys = array(
        build_group_key("campaign", "account_label", "campaign_name"),
        build_group_key("day", "account_label", col("report_date").cast("string")),
        build_group_key("account", "account_label", all_label),
        total_key,
    )
    daily_df = _with_labels(wh, wh.ad_days(period))
    totals_df = sum_by_key(
        ["level", "account_label", "item"],
        daily_df.select(
            inline(group_keys),
            "spend",
            "impressions",
            "clicks",
            *named(leads="total_leads"),
        ),
        single_row_df(wh.spark).select(inline(array(total_key))),
    ).withColumn("spend", converted("spend", exchange_rate))
    return totals_df.withColumns(
        {
            "ctr": safe_divide("clicks", "impressions"),
            "cpc": safe_divide("spend", "clicks"),
            "cpl": safe_divide("spend", "leads"),
        }
    )
