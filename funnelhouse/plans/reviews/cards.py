"""Deal-based KPI cards and the best and worst performers for reviews."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, struct, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import REGIONS, region
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import start_of_day, utc_day
from funnelhouse.functions.numbers import to_money, safe_divide
from funnelhouse.functions.stages import in_pipeline, is_enrolled, is_visa_booked
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import first_per_key
from funnelhouse.operators.periods import (
    PeriodsLike,
    build_period_rows,
    tag_periods,
    tag_periods_and_overall,
)
from funnelhouse.operators.totals import (
    sum_by_key,
    explode_with_total,
    explode_labels,
    stack,
)
from funnelhouse.periods import Period
from funnelhouse.plans.ads.campaigns import campaign_performance
from funnelhouse.plans.staff.consultants import aggregate_consultant_meetings


def executive_cards_by_region(
    wh: Warehouse, periods: PeriodsLike, today: date
) -> DataFrame:
    """Count education leads, bookings, shows and conversions per period (UTC dates) and region."""
    is_new = isnotnull("tag")
    in_education = in_pipeline(V.EDUCATION)
    tagged_deals = tag_periods_and_overall(
        wh.whole.deals, utc_day("created_at"), periods
    )
    deals = tagged_deals.filter(is_new | in_education)
    deal_counts = named(
        education_deals=in_education,
        leads=is_new & in_education,
        value=when(is_new & in_education, col("monetary_value")),
        enrolments=is_new & is_enrolled(),
        voes=is_new & is_visa_booked(),
    )

    is_resolved = (col("start_time") <= start_of_day(today)) & expr(
        "outcome != 'pending' AND lower(appointment_status) != 'invalid'"
    )
    bookings = tag_periods(wh.whole.appointments, utc_day("date_added"), periods)
    booking_counts = named(
        bookings=lit(True),
        meetings=is_resolved,
        attended=is_resolved & expr("outcome = 'show'"),
    )

    keys = ["contact_id", "tag"]
    contact_totals = sum_by_key(
        keys, deals.select(*keys, *deal_counts), bookings.select(*keys, *booking_counts)
    )
    regions = wh.contacts.select("contact_id", region("city").alias("region"))
    contact_window = Window.partitionBy("contact_id")
    metrics = (
        contact_totals.withColumn(
            "education_deals", F.max("education_deals").over(contact_window)
        )
        .dropna(subset="tag")
        .join(regions, "contact_id")
        .withColumn("region", explode_with_total("region", V.ALL))
        .selectExpr(
            "tag",
            "region",
            "leads",
            "value AS opportunity_value",
            "IF(bookings > 0, leads, 0) AS booked",
            "enrolments > 0 AS coes",
            "voes",
            "IF(education_deals > 0, meetings, 0) AS resolved",
            "IF(education_deals > 0, attended, 0) AS shows",
        )
    )
    all_regions = explode_labels([*REGIONS, V.ALL]).alias("region")
    period_region_spine = build_period_rows(wh.spark, periods).select(
        "tag", all_regions
    )
    return sum_by_key(["tag", "region"], metrics, period_region_spine).withColumns(
        {
            "opportunity_value": to_money("opportunity_value"),
            "booking_rate": safe_divide("booked", "leads"),
            "show_rate": safe_divide("shows", "resolved"),
        }
    )


def performance_extremes(
    wh: Warehouse, period: Period, exchange_rate: Decimal
) -> DataFrame:
    """Find the best and worst show rates and the cheapest campaign, subject to minimum volumes."""
    meetings = aggregate_consultant_meetings(wh, period).selectExpr(
        "consultant_id AS subject", "showed AS total", "appointments AS support"
    )
    campaigns = campaign_performance(wh, period, exchange_rate).selectExpr(
        "campaign_key AS subject", "spend AS total", "booked AS support"
    )
    candidates = stack(
        _get_finding_candidates(
            sum_by_key(["subject"], meetings),
            _finding_spec("best_show_rate", min_support=1, lowest=False),
            _finding_spec("worst_show_rate", min_support=3, lowest=True),
        ),
        _get_finding_candidates(
            campaigns, _finding_spec("cheapest_campaign", min_support=2, lowest=True)
        ),
    )
    # Scale to integers before dividing so that equal ratios yield identical doubles and tie.
    sort_key = "double(IF(lowest, total, -total) * 10000) / support"
    top_candidates = first_per_key(
        candidates, ["finding"], sort_key, "support DESC", "subject"
    )
    measure = safe_divide("total", "support").alias("measure")
    return top_candidates.select("finding", "subject", measure, "support")


def _finding_spec(name: str, min_support: int, lowest: bool) -> Column:
    return struct(
        *named(finding=lit(name), min_support=lit(min_support), lowest=lit(lowest))
    )


def _get_finding_candidates(subjects: DataFrame, *finding_specs: Column) -> DataFrame:
    return subjects.select("*", inline(array(*finding_specs))).filter(
        "support >= min_support"
    )
