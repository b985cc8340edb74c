"""Funnel velocity and stage dwell time metrics.

All durations are whole days. Spark's exact median keeps one counter per distinct value, so its
aggregation state is bounded by the date range rather than the number of leads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    lit,
    median,
    percentile_approx,
    struct,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import days_elapsed, local_day, utc_day
from funnelhouse.functions.numbers import to_money, safe_divide
from funnelhouse.functions.stages import has_known_stage, in_pipeline
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    get_last_updated_deal,
    join_contact_facts,
    aggregate_payment_history,
    aggregate_by_contact,
    get_recent_leads,
    drop_null_contacts,
)

TRANSITIONS = {
    "lead_to_booked": ("lead_date", "booked_date"),
    "booked_to_showed": ("booked_date", "show_date"),
    "showed_to_paid": ("show_date", "paid_date"),
}
STALLED_THRESHOLD_DAYS = 30

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _build_lead_journeys(wh: Warehouse, period: Period) -> DataFrame:
    """Return the period's leads with local dates of first-ever booking, attendance and payment."""
    appointment_dates = aggregate_by_contact(
        wh.whole.valid_appointments,
        booked_date=local_day(F.min("date_added")),
        show_date=local_day(expr("min(start_time) FILTER (WHERE outcome = 'show')")),
    )
    leads = join_contact_facts(
        get_recent_leads(wh, period), appointment_dates, aggregate_payment_history(wh)
    )
    return leads.withColumn("paid_date", local_day("first_paid_at"))


def journey_leads(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return each lead's days to first booking, attendance and payment.

    Durations are negative when the event precedes the lead date.
    """
    leads = join_contact_facts(
        _build_lead_journeys(wh, period),
        get_last_updated_deal(wh.whole.deals, *DEAL_STATE_COLUMNS),
    )
    return leads.select(
        "contact_id",
        "contact_name",
        "email",
        "lead_date",
        "is_created",
        "is_revived",
        *DEAL_STATE_COLUMNS,
        to_money("total_payment").alias("total_payment"),
        *named(
            age_days=days_elapsed(today, "lead_date"),
            days_to_booking=datediff("booked_date", "lead_date"),
            days_to_show=datediff("show_date", "lead_date"),
            days_to_payment=datediff("paid_date", "lead_date"),
        ),
    )


def journey_velocity(wh: Warehouse, period: Period) -> DataFrame:
    """Compute the lead count, conversion rate, and mean and median days for each transition."""
    summaries = []
    for transition, (start_column, end_column) in TRANSITIONS.items():
        days = datediff(end_column, start_column)
        metrics = named(
            transition=lit(transition),
            leads=count(end_column),
            conversion=safe_divide(count(end_column), count(start_column)),
            mean_days=avg(days),
            median_days=median(days),
        )
        summaries.append(struct(*metrics))
    return (
        _build_lead_journeys(wh, period)
        .agg(array(*summaries).alias("rows"))
        .select(inline("rows"))
    )


def furthest_stages(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return each lead's furthest stage per main pipeline, with days to reach it and dwell time."""
    deals = wh.whole.deals.filter(
        has_known_stage() & in_pipeline(V.EDUCATION, V.VISA, V.ADMISSION)
    )
    furthest_deals = latest_per_key(
        drop_null_contacts(deals),
        ["contact_id", "pipeline_name"],
        "stage_order",
        "updated_at",
        "opportunity_id",
    )
    updated_date = utc_day("updated_at")
    return furthest_deals.join(
        get_recent_leads(wh, period).select("contact_id"), "contact_id"
    ).select(
        "contact_id",
        "pipeline_name",
        "stage_order",
        "stage_name",
        *named(
            days_to_reach=datediff(updated_date, utc_day("created_at")),
            days_in_stage=days_elapsed(today, updated_date),
        ),
    )


def stage_dwell(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Summarize lead counts and dwell time by furthest stage."""
    days_in_stage = col("days_in_stage")
    metrics = named(
        stage_name=F.min("stage_name"),
        leads=count("*"),
        mean_days=avg(days_in_stage),
        median_days=median(days_in_stage),
        max_days=F.max(days_in_stage),
        stuck_30=count_if(days_in_stage > STALLED_THRESHOLD_DAYS),
        mean_days_to_reach=avg("days_to_reach"),
    )
    return (
        furthest_stages(wh, period, today)
        .groupBy("pipeline_name", "stage_order")
        .agg(*metrics)
    )


def stage_age_quantiles_approx(wh: Warehouse, today: date) -> DataFrame:
    """Summarize days since the last update per stage across all deals.

    The mean is exact and the quantiles are approximate.
    """
    age_days = days_elapsed(today, local_day("updated_at"))
    metrics = named(
        opportunities=count("*"),
        mean_days=avg(age_days),
        quantiles=percentile_approx(age_days, [0.5, 0.9], QUANTILE_ACCURACY),
    )
    return (
        wh.deals.filter(has_known_stage() & isnotnull("updated_at"))
        .groupBy("pipeline_id", "stage_order", "stage_name")
        .agg(*metrics)
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_days",
            "quantiles[1] AS p90_days",
        )
    )
