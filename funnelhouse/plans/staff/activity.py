"""Staff activity metrics derived from the message feed.

This is the largest feed, and it is heavily skewed towards one contact and a few users. It is
therefore deduplicated by user, contact and day before being joined to any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import null_as_false, named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.rules import Rule, classify
from funnelhouse.functions.stages import has_status, in_pipeline
from funnelhouse.functions.text import starts_with_any, is_one_of, fill_null
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.skew import salted_join
from funnelhouse.operators.temporal import asof_join
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    join_contact_facts,
    aggregate_by_contact,
)

# Message types with this prefix are generated by the CRM itself.
ACTIVITY_LOG_PREFIX = "TYPE_ACTIVITY"

# Maps each report column to the name prefix of the stages it counts.
WORKED_STAGES = {
    "new_leads": "new lead",
    "presales_1": "pre sales (1)",
    "presales_2": "pre sales (2)",
    "link_shared": "booking link",
    "post_consultation": "post consultation",
    "no_show": "no show",
}

# Canonical stage labels, covering the old and new names of the two pre-sales stages.
STAGE_LABELS = (
    Rule(V.NEW_LEAD, starts=("new lead",)),
    Rule(V.FOLLOW_UP_1, starts=("follow up 1",)),
    Rule(V.FOLLOW_UP_2, starts=("follow up 2",)),
    Rule(V.PRE_SALES_2, starts=("pre sales (2)", "non responders")),
    Rule(V.PRE_SALES_1, starts=("pre sales",)),
    Rule(V.LINK_SHARED, starts=("booking link",)),
    Rule(V.APPOINTMENT_BOOKED, starts=("appointment booked",)),
    Rule(V.POST_CONSULTATION, starts=("post consultation",)),
    Rule(V.NO_SHOW, starts=("no show",)),
)
LATER_STAGE = "Later Stage"

OUTREACH_PIPELINES = (V.EDUCATION, V.SKILLS)

# HyperLogLog sketches with 2**14 registers: 0.8% standard error, near-exact at low cardinality.
SKETCH_PRECISION = 14


def _filter_staff_messages(messages: DataFrame) -> DataFrame:
    staff_messages = messages.filter("user_id IS NOT NULL AND contact_id IS NOT NULL")
    return staff_messages.filter(
        ~null_as_false(starts_with_any("message_type", ACTIVITY_LOG_PREFIX))
    )


def _filter_outreach_messages(messages: DataFrame) -> DataFrame:
    """Filter to staff messages that are not inbound and add their local date as `day`."""
    outbound = _filter_staff_messages(messages).filter(
        ~null_as_false(is_one_of("direction", "inbound"))
    )
    return outbound.withColumn("day", local_day("date_added"))


def _get_worked_contacts(wh: Warehouse, period: Period) -> DataFrame:
    messages = _filter_staff_messages(wh.whole.messages_in(period))
    contact_users = messages.select("contact_id", "user_id").distinct()
    return wh.in_region(contact_users)


def follower_activity(wh: Warehouse, period: Period) -> DataFrame:
    """Count deals by stage and status for the contacts each user exchanged messages with.

    A stage or status that a deal entered after the period ended is not counted.
    """

    def is_unchanged_after_period(timestamp_col: str) -> Column:
        return ~null_as_false(local_day(timestamp_col) > period.until)

    stage_unchanged = is_unchanged_after_period("last_stage_change_at")
    status_unchanged = is_unchanged_after_period("last_status_change_at")
    flags = named(
        total_opps=lit(True),
        **{
            name: starts_with_any("stage_name", prefix) & stage_unchanged
            for name, prefix in WORKED_STAGES.items()
        },
        lost=has_status("lost") & status_unchanged,
        open_opps=has_status("open") & status_unchanged,
    )
    deal_counts = sum_by_key(
        ["contact_id"], wh.whole.deals.select("contact_id", *flags)
    )
    user_deal_counts = _get_worked_contacts(wh, period).join(deal_counts, "contact_id")
    return sum_by_key(["user_id"], user_deal_counts.drop("contact_id"))


def follower_activity_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return each deal counted in `follower_activity` with the names of users who worked on it."""
    contact_users = wh.catalog.with_user_name(
        _get_worked_contacts(wh, period), "user_id", "user_name"
    )
    user_names = sort_array(collect_set(coalesce("user_name", "user_id")))
    contacts = join_contact_facts(
        aggregate_by_contact(
            contact_users, users=count("*"), worked_by=array_join(user_names, ", ")
        ),
        wh.contacts.select("contact_id", "contact_name", "email", "phone"),
    )
    return salted_join(
        wh.whole.deals, contacts, "contact_id", spread_by="opportunity_id"
    ).select(
        "opportunity_id",
        "opportunity_name",
        "contact_id",
        "contact_name",
        "email",
        "phone",
        *DEAL_STATE_COLUMNS,
        "users",
        "worked_by",
    )


def staged_activity(
    wh: Warehouse, period: Period, pipelines: Sequence[str] = OUTREACH_PIPELINES
) -> DataFrame:
    """Return outreach per user, contact and `day`, with the contact's stage as of that day.

    Includes only contacts whose first education or skills deal is in one of `pipelines`.
    """
    outreach = _filter_outreach_messages(wh.whole.messages_in(period))
    stage_history = wh.whole.stage_observations.filter(col("obs_date") <= period.until)
    outreach_with_stage = asof_join(
        outreach.select("contact_id", "day", "user_id").distinct(),
        stage_history.withColumnRenamed("obs_date", "day"),
        key="contact_id",
        day="day",
    )
    first_deal_sql = (
        "min((created_at IS NULL, created_at, opportunity_id, pipeline_name))"
    )
    origin_pipelines = aggregate_by_contact(
        wh.whole.deals.filter(in_pipeline(*OUTREACH_PIPELINES)),
        origin_pipeline=expr(f"{first_deal_sql}.pipeline_name"),
    )
    eligible_contacts = origin_pipelines.filter(col("origin_pipeline").isin(*pipelines))
    return outreach_with_stage.join(
        wh.in_region(eligible_contacts), "contact_id"
    ).select(
        "user_id",
        "contact_id",
        "day",
        "origin_pipeline",
        classify("stage", STAGE_LABELS, LATER_STAGE).alias("stage_label"),
    )


def activity_by_stage(
    wh: Warehouse, period: Period, pipelines: Sequence[str] = OUTREACH_PIPELINES
) -> DataFrame:
    """Count the distinct contacts each user messaged, by their stage as of the outreach date."""
    by_stage = staged_activity(wh, period, pipelines).groupBy("user_id", "stage_label")
    return by_stage.agg(count_distinct("contact_id").alias("contacts"))


def staff_reach_approx(wh: Warehouse) -> DataFrame:
    """Estimate distinct contacts reached per user and month, with subtotals and a grand total.

    One HyperLogLog sketch per user and month is built map-side; the totals merge those sketches.
    """
    month = col("day").cast("string").substr(1, 7)
    monthly_sketches = (
        _filter_outreach_messages(wh.messages)
        .filter("day IS NOT NULL")
        .groupBy("user_id", month.alias("month"))
        .agg(
            *named(first_day=F.min("day"), last_day=F.max("day")),
            hll_sketch_agg("contact_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    estimated_contacts = greatest(hll_sketch_estimate(hll_union_agg("sketch")), lit(1))
    reach_cube = monthly_sketches.cube("user_id", "month").agg(
        *named(
            first_day=F.min("first_day"),
            last_day=F.max("last_day"),
            contacts=estimated_contacts,
        )
    )
    return reach_cube.select(
        *named(
            user_id=fill_null("user_id", V.ALL_PLACEHOLDER),
            period=fill_null("month", "all"),
        ),
        "first_day",
        "last_day",
        "contacts",
    )
