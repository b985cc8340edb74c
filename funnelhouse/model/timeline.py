"""Point-in-time table of each contact's end-of-day stage, for each date with a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from funnelhouse.functions.dates import local_day
from funnelhouse.operators.totals import stack


def stage_timeline(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the last known `stage` per `contact_id` and local `obs_date`.

    The CRM stores only a deal's current stage, so history is reconstructed from stage transitions
    and each deal's initial stage: the `old_stage` of its first transition, or its current stage if
    it has none. On timestamp ties, transitions take precedence, then the highest ID.
    """
    # Both branches select the same event columns so that Spark can serve them from one scan.
    event_struct = "(changed_at, event_id, old_stage, new_stage, contact_id)"
    stage_exit_sql = (
        f"IF(changed_at IS NULL OR old_stage IS NULL, NULL, {event_struct})"
    )
    first_transitions = events.groupBy("opportunity_id").agg(
        expr(f"min({stage_exit_sql}).old_stage AS left_stage"),
        lit(True).alias("has_moved"),
    )
    # Exclude deals with transitions but no known `old_stage`: their initial stage is unknown.
    eligible_deals = deals.join(first_transitions, "opportunity_id", "left").filter(
        "has_moved IS NULL OR left_stage IS NOT NULL"
    )
    initial_stages = eligible_deals.selectExpr(
        "contact_id",
        "created_at AS observed_at",
        "false AS is_move",
        "opportunity_id AS id",
        "IF(has_moved, left_stage, stage_name) AS stage",
    )
    transitions = events.selectExpr(
        "contact_id",
        "changed_at AS observed_at",
        "true AS is_move",
        "event_id AS id",
        "new_stage AS stage",
        "old_stage",
    )
    observation_sql = (
        "IF(stage IS NULL, NULL, (observed_at, is_move, id, stage, old_stage))"
    )
    return (
        stack(initial_stages, transitions)
        .filter("contact_id IS NOT NULL AND observed_at IS NOT NULL")
        .groupBy("contact_id", local_day("observed_at").alias("obs_date"))
        .agg(expr(f"max({observation_sql}).stage AS stage"))
    )
