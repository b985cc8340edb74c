"""Lead milestone reports, with each milestone evaluated independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import (
    any_row_matches,
    case_when,
    null_as_false,
    branch_if_not_null,
    named,
    map_values,
)
from funnelhouse.functions.dates import days_elapsed, local_day, utc_day
from funnelhouse.functions.identity import is_auto_responder
from funnelhouse.functions.numbers import to_money, safe_divide
from funnelhouse.functions.stages import (
    at_or_past,
    at_stage,
    has_reached_education_stage,
    has_known_stage,
    has_status,
    in_pipeline,
    is_enrolled,
)
from funnelhouse.functions.text import is_non_empty, is_one_of
from funnelhouse.functions.tracking import submission_label
from funnelhouse.model.crm import is_survey
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import sum_by_key, single_row_df
from funnelhouse.periods import Period
from funnelhouse.plans.contacts.intake import (
    ORGANIC_BUCKET,
    PAID_BUCKET,
    UNPAID_BUCKETS,
)
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    get_last_updated_deal,
    join_contact_facts,
    get_latest_submission,
    aggregate_payment_history,
    aggregate_by_contact,
    get_recent_leads,
    aggregate_submission_history,
    drop_null_contacts,
)
from funnelhouse.plans.revenue.conversions import with_owner_office

MILESTONES = (
    "qualified",
    "link_shared",
    "appointment_stage",
    "visa_booked",
    "showed",
    "enrolled",
)

# The stage at which each level starts in each pipeline. Levels are shared across pipelines:
# 1 (lead), 2 (qualified), 3 (pre-sales), 4 (booked), 5 (paid) and 6 (converted).
LEVEL_STAGES = (
    (2, V.EDUCATION, V.QUALIFIER),
    (3, V.EDUCATION, V.PRE_SALES_1),
    (4, V.EDUCATION, V.APPOINTMENT_BOOKED),
    (4, V.VISA, V.VISA_BOOKED),
    (5, V.ADMISSION, V.COE_PAYMENT_RECEIVED),
    (5, V.VISA_SERVICE, V.PAYMENT_RECEIVED),
    (6, V.EDUCATION, V.COE_RECEIVED),
    (6, V.ADMISSION, V.COE_RECEIVED),
    (6, V.VISA_SERVICE, V.APPLICATION_SUBMITTED),
)
TOP_LEVEL = 6

# Source bucket mappings for form traffic type, contact source class and first-touch source.
TRAFFIC_BUCKETS = {**UNPAID_BUCKETS, "email marketing": "Email Marketing"}
CLASS_BUCKETS = {
    "meta_paid": PAID_BUCKET,
    "website_form": "Website Form",
    "organic_seo": ORGANIC_BUCKET,
}
FIRST_TOUCH_BUCKETS = {
    "referral": "Referral",
    "social media": "Social Media",
    "direct traffic": "Direct",
    "crm ui": "CRM / Manual",
}


def _get_leads_with_milestones(wh: Warehouse, period: Period, today: date) -> DataFrame:
    is_past_consultation = (
        in_pipeline(V.EDUCATION)
        & at_stage(
            V.POST_CONSULTATION, V.INITIAL_REQUESTED, V.INITIAL_RECEIVED, V.COE_RECEIVED
        )
    ) | (
        in_pipeline(V.VISA) & at_stage(V.POST_CONSULTATION, V.FEE_REQUESTED, V.FEE_PAID)
    )
    deal_flags = aggregate_by_contact(
        wh.whole.deals,
        qualified=any_row_matches(at_or_past(V.EDUCATION, V.QUALIFIED_ORDER)),
        link_shared=any_row_matches(has_reached_education_stage(V.LINK_SHARED_ORDER)),
        appointment_stage=any_row_matches(has_reached_education_stage(V.BOOKED_ORDER)),
        visa_booked=any_row_matches(at_or_past(V.VISA, V.VISA_BOOKED_ORDER)),
        after_meeting=any_row_matches(is_past_consultation),
        enrolled=any_row_matches(is_enrolled()),
    )
    attendance = aggregate_by_contact(
        wh.whole.appointments.filter("outcome = 'show'"), attended=lit(True)
    )
    leads = join_contact_facts(
        get_recent_leads(wh, period),
        deal_flags,
        attendance,
        aggregate_payment_history(wh),
    )
    return leads.withColumn("showed", expr("attended OR after_meeting")).withColumns(
        {
            **{milestone: null_as_false(milestone) for milestone in MILESTONES},
            "age_days": greatest(days_elapsed(today, utc_day("date_added")), lit(0)),
            "total_payment": to_money("total_payment"),
        }
    )


def milestone_flags(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return milestones, age and lifetime payments for leads created or revived in the period."""
    leads = _get_leads_with_milestones(wh, period, today)
    return leads.select("contact_id", *MILESTONES, "age_days", "total_payment")


def milestone_detail(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return `milestone_flags` enriched with source, owner and current deal dimensions."""
    latest_submissions = get_latest_submission(
        wh.whole.named_submissions.withColumn("submission_label", submission_label()),
        "kind",
        "form_name",
        "campaign",
        "session_source",
        "event_source",
        "submission_label",
    )
    latest_deals = get_last_updated_deal(
        wh.whole.deals, *DEAL_STATE_COLUMNS, "created_at", "updated_at"
    )
    leads = join_contact_facts(
        _get_leads_with_milestones(wh, period, today), latest_submissions, latest_deals
    )
    days_to_stage = greatest(
        datediff(utc_day("updated_at"), utc_day("created_at")), lit(0)
    )
    return with_owner_office(wh, leads, "assigned_to").select(
        "contact_id",
        "email",
        "lead_date",
        "is_created",
        "is_revived",
        "source_class",
        _source_bucket().alias("source_bucket"),
        "submission_label",
        "owner_name",
        "office",
        *MILESTONES,
        *DEAL_STATE_COLUMNS,
        days_to_stage.alias("days_to_stage"),
        "age_days",
        "total_payment",
    )


def _source_bucket() -> Column:
    event_source = col("event_source")
    is_paid = (
        is_non_empty("campaign")
        | is_one_of("session_source", V.PAID_SOCIAL)
        | is_one_of(event_source, V.PAID_SOCIAL)
    )
    return case_when(
        [
            (is_paid, PAID_BUCKET),
            branch_if_not_null(map_values(lower(event_source), TRAFFIC_BUCKETS)),
            (is_survey() & isnotnull("form_name"), "Survey"),
            (is_non_empty(event_source), event_source),
            branch_if_not_null(map_values("source_class", CLASS_BUCKETS)),
            branch_if_not_null(map_values(lower("first_source"), FIRST_TOUCH_BUCKETS)),
        ],
        "Other",
    )


def _aggregate_cohort_deals(
    wh: Warehouse, period: Period, deals: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate deals created in the period or whose contact's latest submission falls in it.

    Returns up to two rows per contact: one for new deals and one for older deals.
    """
    is_new = null_as_false(period.has_local("created_at")).alias("is_new")
    grouped_deals = drop_null_contacts(deals.filter(has_known_stage())).groupBy(
        "contact_id", is_new
    )
    totals = join_contact_facts(
        grouped_deals.agg(*named(**aggregates)), aggregate_submission_history(wh)
    )
    active = totals.filter(col("is_new") | period.has_local("last_submitted_at"))
    return wh.in_region(active).select("contact_id", *aggregates)


def intake_summary(wh: Warehouse, period: Period, today: date) -> DataFrame:
    """Return one row of intake totals, booking milestone overlap and post-consultation wait."""
    new_contacts = wh.contacts.filter(
        period.has_local("date_added") & ~is_auto_responder("contact_name")
    )
    new_deals = wh.opportunities.filter(period.has_local("created_at")).select(
        *named(opps_created=lit(True), open_opps=has_status("open") | isnull("status")),
        *(
            has_status(status).alias(f"{status}_opps")
            for status in ("won", "lost", "abandoned")
        ),
    )

    is_waiting = at_stage(V.POST_CONSULTATION)
    wait_days = when(is_waiting, days_elapsed(today, local_day("updated_at")))
    cohort_metrics = _aggregate_cohort_deals(
        wh,
        period,
        wh.whole.deals,
        links=any_row_matches(at_or_past(V.EDUCATION, V.LINK_SHARED_ORDER)),
        visas=any_row_matches(at_or_past(V.VISA, V.VISA_BOOKED_ORDER)),
        waiting=any_row_matches(is_waiting),
        wait_days=F.sum(wait_days),
        waits=count(wait_days),
    )
    progress = sum_by_key(["contact_id"], cohort_metrics).selectExpr(
        "links > 0 AS link_shared",
        "links > 0 AND visas > 0 AS link_and_visa",
        "waiting > 0 AS post_consultation",
        "wait_days",
        "waits",
    )
    totals = sum_by_key(
        [], new_contacts.selectExpr("true AS contacts_created"), new_deals, progress
    )
    mean_wait = safe_divide("wait_days", "waits")
    return totals.withColumn("mean_wait_days", mean_wait).drop("wait_days", "waits")


def stage_levels(wh: Warehouse, period: Period) -> DataFrame:
    """Count the period's active contacts by their highest deal level across pipelines.

    `contacts` counts those at exactly that level, and `at_or_past` those at that level or higher.
    """
    stages = wh.catalog.stages().join(wh.catalog.pipelines(), "pipeline_id")
    level_branches = [
        (in_pipeline(name) & at_stage(stage), level)
        for level, name, stage in LEVEL_STAGES
    ]
    cumulative_window = Window.partitionBy("pipeline_id").orderBy("stage_order")
    running_max_level = F.max(case_when(level_branches, 1)).over(cumulative_window)
    levels = stages.select(
        "pipeline_id", "stage_order", running_max_level.alias("level")
    )

    deals = wh.whole.deals.join(
        wh.catalog.small(levels), ["pipeline_id", "stage_order"]
    )
    level = when(has_status("won"), TOP_LEVEL).otherwise(col("level"))
    max_levels = aggregate_by_contact(
        _aggregate_cohort_deals(wh, period, deals, top=F.max(level)), top=F.max("top")
    )
    reached_levels = max_levels.selectExpr("top", "explode(sequence(1, top)) AS level")
    return sum_by_key(
        ["level"],
        single_row_df(wh.spark).selectExpr(
            f"explode(sequence(1, {TOP_LEVEL})) AS level"
        ),
        reached_levels.selectExpr(
            "level", "level = top AS contacts", "true AS at_or_past"
        ),
    )
