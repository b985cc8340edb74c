"""Consultant performance metrics. The roster is small, so ranking in a single partition is safe."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, row_number, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import bucket_start
from funnelhouse.functions.numbers import to_money, zero_if_null, safe_divide
from funnelhouse.functions.stages import is_enrolled, is_visa_booked
from funnelhouse.functions.text import fill_null
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.periods import DAY, Period
from funnelhouse.plans.per_contact import (
    join_contact_facts,
    aggregate_by_contact,
    drop_null_contacts,
)
from funnelhouse.plans.revenue.gateway import paid_consultations
from funnelhouse.plans.staff.meetings import (
    is_online,
    count_known_contact_meetings,
    filter_weekday_appointments,
)

BENCHMARK_DAYS = 90
BENCHMARK_QUANTILE = 0.75
MIN_CALENDAR_APPOINTMENTS = 3

# Weight of the show rate in the ranking score; the remainder goes to slot utilisation.
SHOW_RATE_WEIGHT = Fraction(3, 5)


def _compute_show_rates(
    wh: Warehouse, appointments: DataFrame, min_per_calendar: int
) -> DataFrame:
    flags = appointments.selectExpr(
        "calendar_id", "true AS appointments", "outcome = 'show' AS shows"
    )
    calendar_counts = sum_by_key(["calendar_id"], flags).filter(
        col("appointments") >= min_per_calendar
    )
    assigned_calendars = wh.catalog.with_consultant(calendar_counts).filter(
        "consultant_id IS NOT NULL"
    )
    totals = sum_by_key(
        ["consultant_id"],
        assigned_calendars.select("consultant_id", "appointments", "shows"),
    )
    return totals.withColumn("show_rate", safe_divide("shows", "appointments"))


def consultant_show_rates(wh: Warehouse, period: Period) -> DataFrame:
    """Return each consultant's show rate for meetings in the period, including weekends."""
    return _compute_show_rates(
        wh, wh.tracked_appointments.filter(period.has_utc("start_time")), 1
    )


def show_rate_benchmark(wh: Warehouse, today: date) -> DataFrame:
    """Return weekday show rates and their upper quartile as `benchmark`.

    The lookback window covers the `BENCHMARK_DAYS` days before `today`.
    """
    recent_appointments = filter_weekday_appointments(
        wh.tracked_appointments, Period.ending(today - DAY, BENCHMARK_DAYS)
    )
    benchmark = percentile("show_rate", BENCHMARK_QUANTILE).over(Window.partitionBy())
    return _compute_show_rates(
        wh, recent_appointments, MIN_CALENDAR_APPOINTMENTS
    ).withColumn("benchmark", benchmark)


def _get_converted_contacts(wh: Warehouse) -> DataFrame:
    deals = wh.whole.deals.filter(is_enrolled() | is_visa_booked())
    return aggregate_by_contact(deals, converted=lit(True))


def aggregate_consultant_meetings(wh: Warehouse, period: Period) -> DataFrame:
    """Return the `appointment_stats` counts per contact and calendar, with `consultant_id`."""
    counts = count_known_contact_meetings(wh, period, "calendar_id")
    return wh.catalog.with_consultant(counts).filter("consultant_id IS NOT NULL")


def consultant_matrix(
    wh: Warehouse, period: Period, today: date, slots_per_day: int = V.SLOTS_PER_DAY
) -> DataFrame:
    """Return each consultant's meetings, slot utilisation, conversions, revenue and rank."""
    wh = wh.sharing(
        appointments="""appointment_id contact_id calendar_id appointment_status outcome title
            start_time date_added"""
    )
    meetings = wh.catalog.with_calendar_name(
        aggregate_consultant_meetings(wh, period)
    ).select(
        "contact_id",
        "consultant_id",
        "appointments",
        "showed",
        "noshow",
        when(is_online(), col("appointments")).alias("online"),
    )
    totals = sum_by_key(
        ["consultant_id"],
        wh.catalog.consultants().select("consultant_id"),
        join_contact_facts(
            sum_by_key(["contact_id", "consultant_id"], meetings),
            _get_converted_contacts(wh),
        ).drop("contact_id"),
        paid_consultations(wh, period).selectExpr(
            "consultant_id", "true AS paid_count", "net"
        ),
    )

    slots = slots_per_day * period.weekdays
    appointments = col("appointments")
    showed = col("showed")
    show_rate = safe_divide(showed, appointments)
    benchmark = show_rate_benchmark(wh, today).agg(F.max("benchmark")).scalar()

    # Use integer operands and divide only once, so floating-point error cannot break ties.
    show_weight = SHOW_RATE_WEIGHT.numerator
    utilisation_weight = SHOW_RATE_WEIGHT.denominator - show_weight
    score = safe_divide(
        show_weight * slots * showed + utilisation_weight * appointments * appointments,
        appointments,
    )
    rank_window = Window.partitionBy().orderBy(
        zero_if_null(score).desc(), appointments.desc(), "consultant_id"
    )
    return totals.select(
        "consultant_id",
        "appointments",
        "showed",
        "noshow",
        "online",
        *named(
            slots=lit(slots).cast("bigint"),
            utilisation=safe_divide(appointments, lit(slots)),
            show_rate=show_rate,
            benchmark_gap=show_rate - benchmark,
            converted="converted",
            paid_count="paid_count",
            paid_total=to_money("net"),
            rank=row_number().over(rank_window),
        ),
    )


def consultation_takings(
    wh: Warehouse, period: Period, grain: str = "saturday_week"
) -> DataFrame:
    """Return weekday meetings, paid meetings and revenue per bucket and fee-charging consultant."""
    meetings = wh.catalog.with_consultant(
        filter_weekday_appointments(wh.valid_appointments, period)
    )
    keys = ["meeting_date", "consultant_id"]
    combined = stack(
        meetings.filter("is_paid").selectExpr(
            *keys, "true AS booked", "outcome = 'show' AS showed"
        ),
        paid_consultations(wh, period).selectExpr(
            *keys, "true AS paid_count", "net AS paid_total"
        ),
    )
    bucketed = combined.withColumn("period_start", bucket_start("meeting_date", grain))
    totals = sum_by_key(
        ["period_start", "consultant_id"], bucketed.drop("meeting_date")
    )
    return totals.withColumn("paid_total", to_money("paid_total"))


def calendar_results(wh: Warehouse, period: Period) -> DataFrame:
    """Aggregate contacts with weekday meetings, their conversions and CRM payments per calendar.

    Rows are not additive: a contact who used two calendars is counted in both, along with their
    payments. Use `paid_consultations` for an additive measure.
    """
    payments = wh.whole.succeeded_payments.filter(
        period.has_utc("created_at") & (col("net") > 0)
    )
    contact_payments = aggregate_by_contact(
        payments,
        paid_contacts=lit(True),
        paid_count=count("*"),
        paid_total=F.sum("net"),
    )
    contact_calendars = drop_null_contacts(
        filter_weekday_appointments(wh.whole.tracked_appointments, period)
    ).select(
        "contact_id",
        *named(calendar_id=fill_null("calendar_id", V.NONE), contacts=lit(True)),
    )
    joined = join_contact_facts(
        wh.in_region(contact_calendars.distinct()),
        _get_converted_contacts(wh),
        contact_payments,
    ).drop("contact_id")
    return sum_by_key(["calendar_id"], joined).withColumn(
        "paid_total", to_money("paid_total")
    )
