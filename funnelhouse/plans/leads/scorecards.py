"""Executive reports: leads by source, headline KPIs and period-over-period change flags."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import (
    explode_distinct,
    case_when,
    null_as_false,
    named,
)
from funnelhouse.functions.numbers import converted, zero_if_null, safe_divide
from funnelhouse.functions.stages import has_status
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.compare import (
    Metric,
    as_double,
    compare_periods,
    exceeds_threshold,
)
from funnelhouse.operators.periods import (
    build_period_map,
    build_period_rows,
    tag_periods,
)
from funnelhouse.operators.ranking import keep_top_labels
from funnelhouse.operators.totals import (
    sum_by_key,
    explode_with_total,
    explode_labels,
    single_row_df,
    stack,
)
from funnelhouse.periods import Period, Periods
from funnelhouse.plans.leads.attribution import (
    get_attributed_leads,
    aggregate_headline_leads,
    aggregate_leads,
    source_group,
)
from funnelhouse.plans.leads.cohort import is_upcoming
from funnelhouse.plans.leads.signals import NO_EXTRA_SIGNALS, ExtraSignals
from funnelhouse.plans.revenue.conversions import conversion_count, has_converted

EXECUTIVE_METRICS = {
    "leads": Metric("leads"),
    "booked": Metric("booked"),
    "showed": Metric("showed"),
    "queries": Metric("queries"),
    "conversions": Metric("conversions"),
    "ad_spend": Metric("ad_spend"),
    "revenue": Metric("revenue"),
    "booking_rate": Metric("booked", per="leads"),
    "show_rate": Metric("showed", per="booked"),
    "blended_cpl": Metric("ad_spend", per="leads"),
    "blended_cpa": Metric("ad_spend", per="booked"),
    "paid_cpl": Metric("ad_spend", per="paid_leads"),
}
RATE_METRICS = ("booking_rate", "show_rate")
COST_METRICS = ("ad_spend", "blended_cpl", "blended_cpa", "paid_cpl")
MONITORED_METRICS = ("leads", "booked", "blended_cpa", *RATE_METRICS)


@dataclass(frozen=True)
class ChangeThresholds:
    """Thresholds for flagging a change in a metric."""

    volume_percent: float = 5
    overall_rate_points: float = 2
    account_rate_points: float = 1
    query_share_percent: float = 35


DEFAULT_THRESHOLDS = ChangeThresholds()


def source_scorecard(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Count headline leads, bookings, shows, wins and losses per source group and in total."""
    leads = get_attributed_leads(
        wh, period.alone(), ExtraSignals(deals={"converted": has_converted(period)})
    )
    counts = aggregate_headline_leads(
        wh,
        leads.withColumn("source_group", explode_with_total(source_group(), V.TOTAL)),
        ["source_group"],
        leads=lit(True),
        opportunities="n_opps",
        booked="booked",
        showed="showed",
        upcoming=is_upcoming(today),
        open_leads=has_status("open"),
        won_leads=has_status("won"),
        lost_leads=has_status("lost", "abandoned"),
        no_opportunity=~null_as_false(has_status("open", "won", "lost", "abandoned")),
        converted="converted",
    )
    total_row = single_row_df(wh.spark).withColumn("source_group", lit(V.TOTAL))
    total_leads = F.max("leads").over(Window.partitionBy())
    return sum_by_key(["source_group"], counts, total_row).withColumns(
        {
            "booking_rate": zero_if_null(safe_divide("booked", "leads")),
            "show_rate": zero_if_null(safe_divide("showed", "booked")),
            "lead_share": zero_if_null(safe_divide("leads", total_leads)),
        }
    )


def daily_leads_top_sources(
    wh: Warehouse, period: Period, sources: int = 6
) -> DataFrame:
    """Count daily headline leads for the top sources, grouping the rest into one series."""
    leads = get_attributed_leads(wh, period.alone()).withColumn(
        "source", col("lead_source")
    )
    keys = ["lead_date", "source"]
    daily_counts = sum_by_key(
        keys, aggregate_headline_leads(wh, leads, keys, leads=lit(True))
    )
    return sum_by_key(
        keys, keep_top_labels(daily_counts, "source", "leads", sources, V.OTHERS)
    )


def executive_kpis(wh: Warehouse, period: Period, exchange_rate: Decimal) -> DataFrame:
    """Return one row per headline metric, compared with the prior period of equal length."""
    periods = period.with_prior()
    # Clients convert and pay long after becoming leads, so retain them even outside the cohort.
    extras = ExtraSignals(
        deals={"converted": build_period_map(periods, conversion_count)},
        payments={"paid": build_period_map(periods, _sum_net_payments)},
        keep="array_max(map_values(converted)) > 0 OR array_max(map_values(paid)) IS NOT NULL",
    )
    outcome_metrics = {
        "conversions": expr("converted[tag]"),
        "revenue": expr("paid[tag]"),
    }
    totals = sum_by_key(
        ["tag"],
        build_period_rows(wh.spark, periods).select("tag"),
        _aggregate_lead_counts(wh, periods, extras, **outcome_metrics).drop(
            "account_label"
        ),
        _get_ad_spend(wh, periods).select("tag", "spend"),
    ).withColumn("ad_spend", converted("spend", exchange_rate))

    metric = col("metric")
    change_numerator = col("in_points.top")
    return compare_periods(totals, [], EXECUTIVE_METRICS).select(
        "metric",
        *named(
            current_value=as_double("now"),
            prior_value=as_double("before"),
            pct_change=as_double("in_percent"),
            point_change=when(metric.isin(*RATE_METRICS), as_double("in_points")),
            is_good=when(change_numerator != 0, _is_improvement(change_numerator)),
        ),
    )


def kpi_change_flags(
    wh: Warehouse,
    period: Period,
    exchange_rate: Decimal,
    thresholds: ChangeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each monitored metric's change as good, warn or steady, overall and per ad account.

    The overall segment also monitors the share of inquiry-only contacts.
    """
    metrics = {name: EXECUTIVE_METRICS[name] for name in MONITORED_METRICS}
    metrics["query_share"] = Metric("100 * queries", per="queries + leads")
    metric = col("metric")
    is_overall = col("segment") == V.ALL
    is_rate = metric.isin(*RATE_METRICS)
    is_share = metric == "query_share"

    changes = (
        compare_periods(
            _aggregate_by_segment(wh, period, exchange_rate), ["segment"], metrics
        )
        .filter(is_overall | ~is_share)
        .withColumn(
            "move",
            case_when(
                [(is_share, col("now")), (is_rate, col("in_points"))], col("in_percent")
            ),
        )
    )
    is_flagged = case_when(
        [
            (is_share, exceeds_threshold("move", thresholds.query_share_percent)),
            (
                is_rate & is_overall,
                exceeds_threshold(
                    "move", thresholds.overall_rate_points, inclusive=True
                ),
            ),
            (is_rate, exceeds_threshold("move", thresholds.account_rate_points)),
        ],
        exceeds_threshold("move", thresholds.volume_percent),
    )
    change = as_double("move")
    level = case_when(
        [
            (change.isNull(), None),
            (~is_flagged, "steady"),
            (~is_share & _is_improvement(change), "good"),
        ],
        "warn",
    )
    return changes.select("segment", *named(rule=metric, change=change, level=level))


def _aggregate_by_segment(
    wh: Warehouse, period: Period, exchange_rate: Decimal
) -> DataFrame:
    """Sum current and prior period leads and spend, overall and per ad account in the catalog."""
    periods = period.with_prior()
    segments = explode_distinct(lit(V.ALL), "account_label").alias("segment")
    accounts = wh.catalog.of_kind("ad_account").selectExpr("name AS account_label")
    ads = wh.catalog.with_account_label(_get_ad_spend(wh, periods))
    return sum_by_key(
        ["segment", "tag"],
        stack(accounts, single_row_df(wh.spark))
        .select(segments)
        .withColumn("tag", explode_labels(periods)),
        _aggregate_lead_counts(wh, periods).select(segments, "*").drop("account_label"),
        ads.select(segments, "tag", "spend"),
    ).withColumn("ad_spend", converted("spend", exchange_rate))


def _aggregate_lead_counts(
    wh: Warehouse,
    periods: Periods,
    extras: ExtraSignals = NO_EXTRA_SIGNALS,
    **contact_metrics: Column,
) -> DataFrame:
    """Pre-aggregate by `tag` and `account_label`. `contact_metrics` include non-headline rows."""
    lead_metrics = {"leads": lit(True), "booked": "booked", "showed": "showed"}
    contact_metrics["queries"] = col("lead_source") == V.QUERIES
    leads = get_attributed_leads(wh, periods, extras)
    is_headline = col("is_headline")
    return aggregate_leads(
        wh, leads, ["tag"], **lead_metrics, **contact_metrics
    ).select(
        "tag",
        "account_label",
        *contact_metrics,
        *(when(is_headline, col(name)).alias(name) for name in lead_metrics),
        when(is_headline & col("is_paid"), col("leads")).alias("paid_leads"),
    )


def _get_ad_spend(wh: Warehouse, periods: Periods) -> DataFrame:
    return tag_periods(wh.ad_days(*periods.values()), "report_date", periods)


def _sum_net_payments(period: Period) -> Column:
    return F.sum(when(period.has_utc("created_at"), col("net")))


def _is_improvement(change: Column) -> Column:
    """Check whether a change is an improvement: a decrease for costs, an increase otherwise."""
    return (change > 0) != col("metric").isin(*COST_METRICS)
