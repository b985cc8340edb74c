"""Funnels based on current deal stages.

Each feed is aggregated once into per-contact flags, and funnel steps are predicates on those flags.
"""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_set,
    explode,
    expr,
    ifnull,
    lit,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import explode_matches, any_row_matches, named
from funnelhouse.functions.rules import Rule, classify
from funnelhouse.functions.stages import (
    at_or_past,
    at_stage,
    has_reached_education_stage,
    has_status,
    in_pipeline,
    is_enrolled,
)
from funnelhouse.functions.text import starts_with_any, fill_empty, fill_null
from funnelhouse.functions.tracking import extract_campaign
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import sum_by_key, explode_labels, single_row_df
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    join_contact_facts,
    get_last_created_deal,
    filter_known_contacts,
    aggregate_by_contact,
    aggregate_submission_history,
)

# Funnel rank by stage name prefix. Unmatched stages default to LATE_STAGE_RANK.
STAGE_RANKS = (
    Rule(1, starts=("new lead", "no show")),
    Rule(2, starts=("pre sales (1)",)),
    Rule(3, starts=("pre sales (2)",)),
    Rule(4, starts=("booking link",)),
    Rule(5, starts=("post consultation",)),
)
LATE_STAGE_RANK = 6


def chained_funnel(wh: Warehouse, period: Period, strict: bool = False) -> DataFrame:
    """Return one row for each `step` reached by each of the period's education leads.

    The steps are lead, booking link, booked, showed, handed off and enrolled. Staff skip stages,
    so by default step 4 depends only on step 2 and step 6 has no prerequisite. With `strict`,
    each step requires the previous one.
    """
    in_education = in_pipeline(V.EDUCATION)
    deal_flags = aggregate_by_contact(
        wh.whole.deals,
        in_education=any_row_matches(in_education),
        is_new=any_row_matches(in_education & period.has_utc("created_at")),
        link_shared=any_row_matches(has_reached_education_stage(V.LINK_SHARED_ORDER)),
        visa_booked=any_row_matches(at_or_past(V.VISA, V.VISA_BOOKED_ORDER)),
        visa_showed=any_row_matches(at_or_past(V.VISA, V.VISA_SHOWED_ORDER)),
        handed_on=any_row_matches(in_pipeline(V.ADMISSION, V.VISA)),
        enrolled=any_row_matches(is_enrolled()),
    )
    attendance = aggregate_by_contact(
        wh.whole.tracked_appointments, showed=any_row_matches(col("outcome") == "show")
    )
    cohort = join_contact_facts(
        filter_known_contacts(wh, deal_flags.filter("in_education")),
        aggregate_submission_history(wh),
        attendance,
    ).filter(col("is_new") | period.has_local("last_submitted_at"))

    conditions = [
        lit(True),
        expr("link_shared"),
        expr("link_shared AND (showed IS NOT NULL OR visa_booked)"),
        expr("link_shared AND (showed OR visa_showed)"),
        expr("link_shared AND showed AND handed_on"),
        expr("enrolled"),
    ]
    if strict:
        conditions = list(accumulate(conditions, operator.and_))
    steps = explode_matches(
        [(condition, step) for step, condition in enumerate(conditions, start=1)]
    )
    return cohort.select(steps.alias("step"), "contact_id")


def _education_steps() -> dict[str, Column]:
    in_education = in_pipeline(V.EDUCATION)
    paying_stages = (V.INITIAL_RECEIVED, V.COE_RECEIVED)
    return {
        "in_education": in_education,
        "link_shared": has_reached_education_stage(V.LINK_SHARED_ORDER),
        "booked": has_reached_education_stage(V.BOOKED_ORDER),
        "showed": in_education
        & at_stage(V.POST_CONSULTATION, V.INITIAL_REQUESTED, *paying_stages),
        "initial": in_education & at_stage(*paying_stages),
        "enrolled": in_education & at_stage(V.COE_RECEIVED),
    }


def _build_fresh_cohort(wh: Warehouse, period: Period) -> DataFrame:
    """Return contacts who submitted a form in the period or are in the education new-lead stage.

    Includes IDs with no contact record. Each row has education step flags, plus `pipelines` and
    `offices` arrays whose sizes are bounded by the catalog.
    """
    deal_summary = aggregate_by_contact(
        wh.whole.deals,
        is_waiting=any_row_matches(in_pipeline(V.EDUCATION) & at_stage(V.NEW_LEAD)),
        pipelines=collect_set("pipeline_name"),
        **{
            step: any_row_matches(condition)
            for step, condition in _education_steps().items()
        },
    )
    period_submissions = wh.whole.submissions.filter(period.has_local("submitted_at"))
    submitters = aggregate_by_contact(period_submissions, sent=lit(True))
    offices = aggregate_by_contact(
        wh.catalog.with_consultant(wh.whole.tracked_appointments),
        offices=collect_set(fill_null("office", V.HEAD_OFFICE)),
    )
    cohort = join_contact_facts(
        deal_summary.join(submitters, "contact_id", "full").filter(
            "is_waiting OR sent"
        ),
        offices,
    )
    return wh.in_region(cohort)


def fresh_cohort_funnel(wh: Warehouse, period: Period) -> DataFrame:
    """Count fresh-cohort contacts per education step, per pipeline and per booking office."""
    steps = list(_education_steps())
    reached_steps = array(lit("leads"), *(when(col(step), step) for step in steps))
    sections = _build_fresh_cohort(wh, period).select(
        *named(
            step=array_compact(reached_steps), pipeline="pipelines", office="offices"
        )
    )
    labels = sections.unpivot([], sections.columns, "section", "labels").select(
        "section", *named(label=explode("labels"), contacts=lit(True))
    )
    all_steps = single_row_df(wh.spark).select(
        *named(section=lit("step"), label=explode_labels(["leads", *steps]))
    )
    return sum_by_key(["section", "label"], labels, all_steps)


def fresh_cohort_bookings(wh: Warehouse, period: Period) -> DataFrame:
    """Return the leads in the `fresh_cohort_funnel` office counts, even without a contact record."""
    contact_offices = _build_fresh_cohort(wh, period).select(
        "contact_id", explode("offices").alias("office")
    )
    campaign = fill_empty(extract_campaign("stored_source"), V.NO_CAMPAIGN)
    return join_contact_facts(
        contact_offices,
        wh.contacts,
        get_last_created_deal(wh.whole.deals, *DEAL_STATE_COLUMNS),
    ).select(
        "contact_id", "office", "email", campaign.alias("campaign"), *DEAL_STATE_COLUMNS
    )


def rank_funnel_by_follower(wh: Warehouse, period: Period) -> DataFrame:
    """Count the period's new deals at or past each stage rank, per follower and overall."""
    deals = wh.deals.filter(period.has_local("created_at")).withColumn(
        "rank", classify("stage_name", STAGE_RANKS, LATE_STAGE_RANK)
    )
    rank = col("rank")
    funnel_columns = named(
        follower_id=explode(
            array_append(ifnull("follower_ids", array()), V.ALL_PLACEHOLDER)
        ),
        total_opps=lit(True),
        presales_1=rank >= 2,
        presales_2=rank >= 3,
        link_shared=rank >= 4,
        post_consultation=rank >= 5,
        no_show=starts_with_any("stage_name", V.NO_SHOW),
        lost=has_status("lost"),
        open_opps=has_status("open"),
    )
    total_row = single_row_df(wh.spark).withColumn(
        "follower_id", lit(V.ALL_PLACEHOLDER)
    )
    return sum_by_key(["follower_id"], deals.select(*funnel_columns), total_row)
