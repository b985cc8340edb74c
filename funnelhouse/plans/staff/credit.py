"""Sales credit attribution for new deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    ifnull,
    sort_array,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import case_when, named
from funnelhouse.functions.stages import (
    at_stage,
    has_known_stage,
    has_status,
    in_pipeline,
)
from funnelhouse.functions.text import contains_any
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.totals import crosstab, with_totals
from funnelhouse.periods import Period
from funnelhouse.plans.funnels.history import TEAM_PIPELINES, get_new_deals_with_origin
from funnelhouse.plans.leads.attribution import (
    get_attributed_leads,
    is_valid_lead,
    source_group,
)
from funnelhouse.plans.per_contact import join_contact_facts, aggregate_by_contact

STATUSES = ("open", "won", "lost", "abandoned")

# Maps each credit matrix column to the stages it counts.
CREDIT_STAGES = {
    "new_lead": (V.NEW_LEAD,),
    "in_communication": (V.IN_COMMUNICATION,),
    "cold_leads": (V.COLD_LEADS,),
    "booking_link_shared": (V.LINK_SHARED,),
    "appointment_booked": (V.APPOINTMENT_BOOKED, V.VISA_BOOKED),
    "post_consultation": (V.POST_CONSULTATION,),
    "no_show": (V.NO_SHOW,),
}


def opportunity_credit_matrix(wh: Warehouse, period: Period) -> DataFrame:
    """Count the period's new deals per sales team member and stage.

    A deal is credited to the members who own or follow it. If there are none, as is common for
    duplicate deals, credit falls back to the members who follow any deal of the same contact.
    """
    members = wh.catalog.team_members()
    team_user_ids = members.agg(sort_array(collect_list("user_id"))).scalar()

    def filter_team_members(user_ids: Column | str) -> Column:
        return array_intersect(team_user_ids, user_ids)

    deal_user_ids = array_append(ifnull("follower_ids", array()), col("owner_id"))
    deal_counts = (
        get_new_deals_with_origin(wh, period)
        .filter(col("origin_pipeline").isin(*TEAM_PIPELINES))
        .withColumn("on_deal", filter_team_members(deal_user_ids))
        .groupBy("contact_id", "stage_name", "on_deal")
        .agg(count("*").alias("total_opps"))
    )
    followers = wh.opportunities.withColumn(
        "user_id", explode(filter_team_members("follower_ids"))
    )
    credits = join_contact_facts(
        deal_counts, aggregate_by_contact(followers, on_contact=collect_set("user_id"))
    ).select(
        expr("explode(IF(size(on_deal) > 0, on_deal, on_contact)) AS user_id"),
        "stage_name",
        "total_opps",
    )
    stage_cases = [(at_stage(*stages), name) for name, stages in CREDIT_STAGES.items()]
    pivot_values = [*CREDIT_STAGES, "later_stage"]
    pivot_col = case_when(stage_cases, pivot_values[-1])
    matrix = crosstab(credits, members, pivot_col, pivot_values, F.sum("total_opps"))
    return matrix.filter("NOT is_total").selectExpr(
        "user_id", "total AS total_opps", *pivot_values
    )


def pipeline_status_matrix(wh: Warehouse, period: Period) -> DataFrame:
    """Count distinct contacts with deals created in the period, by pipeline and status.

    A contact with several deals is counted once per cell and once per total, so totals can be
    smaller than the sums of their cells. The `is_total` row covers all pipelines.
    """
    deals = wh.deals.filter(period.has_local("created_at"))
    status = case_when([(has_status(name), name) for name in STATUSES], "other")
    pipelines = wh.catalog.of_kind("pipeline").selectExpr("name AS pipeline_name")
    return crosstab(
        deals, pipelines, status, [*STATUSES, "other"], count_distinct("contact_id")
    )


def opportunity_breakdown(wh: Warehouse, period: Period) -> DataFrame:
    """Count deals and duplicate deals of the period's new contacts, by source and by consultant.

    The consultant comes from the lead's appointment. For deals at a booked stage, it falls back
    to the consultant associated with the deal's owner.
    """
    in_main_pipeline = in_pipeline(V.EDUCATION, V.VISA, V.ADMISSION, V.VISA_SERVICE)
    owner_consultant = when(
        contains_any("stage_name", V.APPOINTMENT_BOOKED), col("consultant_id")
    )
    deal_counts = (
        wh.catalog.with_consultant(
            wh.deals.filter(has_known_stage() & in_main_pipeline), "owner_id"
        )
        .groupBy("contact_id", owner_consultant.alias("by_owner"))
        .agg(count("*").alias("deals"))
    )
    leads = get_attributed_leads(wh, period.alone()).filter(
        col("is_created") & is_valid_lead()
    )
    id_cols = ["contact_id", "deals", "booked", "showed"]
    section_cols = named(
        source=source_group(), consultant=coalesce("consultant_id", "by_owner")
    )
    unpivoted = (
        wh.catalog.with_consultant(leads)
        .join(deal_counts, "contact_id")
        .unpivot(id_cols, section_cols, "section", "label")
        .filter("label IS NOT NULL")
    )

    def count_contacts_if(condition: Column) -> Column:
        return count_distinct(when(condition, col("contact_id")))

    measures = {
        "contacts": count_distinct("contact_id"),
        "opportunities": F.sum("deals"),
        "duplicates": F.sum("deals") - count_distinct("contact_id"),
        "booked": count_contacts_if(col("booked")),
        "showed": count_contacts_if(col("showed")),
    }
    return with_totals(unpivoted, ["label"], V.TOTAL, ["section"], measures).drop(
        "level"
    )
