"""Funnels built from stage change events, covering both past and current deal stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.numbers import zero_if_null, safe_divide
from funnelhouse.functions.stages import has_known_stage, has_status, in_pipeline
from funnelhouse.functions.text import is_one_of
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import earliest_per_key
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    get_last_updated_deal,
    join_contact_facts,
    get_latest_appointment,
    aggregate_submission_history,
    drop_null_contacts,
)

PRE_SALES_STAGES = (
    V.PRE_SALES,
    V.PRE_SALES_1,
    V.PRE_SALES_2,
    V.NON_RESPONDERS,
    V.FOLLOW_UP_1,
    V.FOLLOW_UP_2,
)
PAYING_STAGES = (V.COE_RECEIVED, V.INITIAL_RECEIVED)
HISTORY_STEPS = ("presales_open", "booked", "showed", "converted")

# Pipelines used by the sales team.
TEAM_PIPELINES = (V.EDUCATION, V.VISA)

# Maps each new-lead outcome to the stages that indicate it.
STAGE_OUTCOMES = {
    "link_shared": (V.LINK_SHARED,),
    "visa_booked": (V.VISA_BOOKED,),
    "booked": (V.APPOINTMENT_BOOKED, V.POST_CONSULTATION),
}


def _build_history_cohort(wh: Warehouse, period: Period) -> DataFrame:
    """Return education and skills leads created or revived in the period, with step flags."""
    in_sales_pipeline = in_pipeline(V.EDUCATION, V.SKILLS)
    is_won = has_status("won") & in_pipeline(V.EDUCATION, V.ADMISSION)
    deal_flags = named(
        selling=in_sales_pipeline,
        is_new=in_sales_pipeline & period.has_local("created_at"),
        is_open=has_status("open") | isnull("status"),
        pre_sales=is_one_of("stage_name", *PRE_SALES_STAGES),
        paying=is_one_of("stage_name", *PAYING_STAGES) | is_won,
    )
    event_flags = [
        (is_one_of("old_stage", *stages) | is_one_of("new_stage", *stages)).alias(name)
        for name, stages in (("pre_sales", PRE_SALES_STAGES), ("paying", PAYING_STAGES))
    ]
    bookings = wh.whole.valid_appointments.filter(period.has_local("date_added"))
    contact_counts = sum_by_key(
        ["contact_id"],
        wh.whole.deals.select("contact_id", *deal_flags),
        wh.whole.stage_events.select("contact_id", *event_flags),
        bookings.selectExpr(
            "contact_id", "true AS bookings", "outcome = 'show' AS shows"
        ),
    )
    cohort = join_contact_facts(
        drop_null_contacts(contact_counts).filter("selling > 0"),
        aggregate_submission_history(wh),
    ).filter((col("is_new") > 0) | period.has_local("last_submitted_at"))
    return wh.in_region(cohort).selectExpr(
        "contact_id",
        "pre_sales > 0 AND is_open > 0 AS presales_open",
        "bookings > 0 AS booked",
        "shows > 0 AS showed",
        "shows > 0 AND paying > 0 AS converted",
    )


def history_funnel(wh: Warehouse, period: Period) -> DataFrame:
    """Return one row of lead counts: total, open after pre-sales, booked, showed and converted."""
    return sum_by_key(
        [],
        _build_history_cohort(wh, period).selectExpr("true AS leads", *HISTORY_STEPS),
    )


def history_funnel_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return `history_funnel` leads with their current state, even without a contact record."""
    leads = join_contact_facts(
        _build_history_cohort(wh, period),
        wh.contacts,
        get_last_updated_deal(
            wh.whole.deals, *DEAL_STATE_COLUMNS, "last_stage_change_at"
        ),
        get_latest_appointment(wh.whole.valid_appointments, "calendar_id"),
    )
    return wh.catalog.with_calendar_name(leads).select(
        "contact_id",
        "contact_name",
        "email",
        "phone",
        *HISTORY_STEPS,
        *DEAL_STATE_COLUMNS,
        local_day("last_stage_change_at").alias("stage_date"),
        "calendar_name",
    )


def get_new_deals_with_origin(wh: Warehouse, period: Period) -> DataFrame:
    """Return deals created in the period with their `origin_pipeline` and `origin_stage`.

    Deals can move between pipelines, so the origin comes from the earliest stage event, falling
    back to the current pipeline and stage.
    """
    events = wh.stage_events.filter("pipeline_name IS NOT NULL")
    first_events = earliest_per_key(
        events, ["opportunity_id"], "changed_at", "event_id"
    ).selectExpr(
        "opportunity_id",
        "pipeline_name AS origin_pipeline",
        "new_stage AS origin_stage",
    )
    deals = wh.deals.filter(has_known_stage() & period.has_local("created_at"))
    return deals.join(first_events, "opportunity_id", "left").withColumns(
        {
            "origin_pipeline": coalesce("origin_pipeline", "pipeline_name"),
            "origin_stage": coalesce("origin_stage", "stage_name"),
        }
    )


def new_lead_outcomes(wh: Warehouse, period: Period) -> DataFrame:
    """Summarize outcomes for contacts who entered or started in the first sales stage."""

    def is_first_stage(pipeline_column: str, stage_column: str) -> Column:
        return col(pipeline_column).isin(*TEAM_PIPELINES) & (
            col(stage_column) == V.NEW_LEAD
        )

    def build_outcome_flags(stage_column: str) -> list[Column]:
        return [
            col(stage_column).isin(*stages).alias(name)
            for name, stages in STAGE_OUTCOMES.items()
        ]

    entered_first_stage = is_first_stage(
        "pipeline_name", "new_stage"
    ) & period.has_local("changed_at")
    started_in_first_stage = is_first_stage("origin_pipeline", "origin_stage")
    contact_counts = sum_by_key(
        ["contact_id"],
        wh.whole.stage_events.select(
            "contact_id",
            entered_first_stage.alias("new_leads"),
            *build_outcome_flags("new_stage"),
        ),
        get_new_deals_with_origin(wh.whole, period).select(
            "contact_id", started_in_first_stage.alias("new_leads")
        ),
        wh.whole.deals.select("contact_id", *build_outcome_flags("stage_name")),
        wh.whole.appointments.selectExpr(
            "contact_id", "outcome = 'show' AS showed", "outcome = 'noshow' AS no_show"
        ),
    )
    outcomes = ["new_leads", *STAGE_OUTCOMES, "showed", "no_show"]
    cohort = drop_null_contacts(wh.in_region(contact_counts)).filter("new_leads > 0")
    totals = sum_by_key(
        [], cohort.selectExpr("true AS size", *(f"{o} > 0 AS {o}" for o in outcomes))
    )
    return totals.unpivot("size", outcomes, "outcome", "contacts").select(
        "outcome",
        "contacts",
        zero_if_null(safe_divide("contacts", "size")).alias("share"),
    )
