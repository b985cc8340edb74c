"""Predicates on a deal's `pipeline_name`, `stage_name`, `stage_order` and `status`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from funnelhouse import vocabulary as V
from funnelhouse.functions.text import is_one_of


def in_pipeline(*names: str) -> Column:
    return col("pipeline_name").isin(*names)


def at_stage(*names: str) -> Column:
    return col("stage_name").isin(*names)


def has_status(*statuses: str) -> Column:
    """Check whether the status is one of `statuses`, ignoring case."""
    return is_one_of("status", *statuses)


def has_known_stage() -> Column:
    """Check whether the deal's stage is defined in its pipeline, even if it has no name."""
    return isnotnull("stage_order")


def at_or_past(pipeline: str, stage_order: int) -> Column:
    return in_pipeline(pipeline) & (col("stage_order") >= stage_order)


def has_reached_education_stage(stage_order: int) -> Column:
    """Match education deals at or past `stage_order`, excluding the parking stage."""
    return at_or_past(V.EDUCATION, stage_order) & (
        col("stage_order") != V.PARKING_ORDER
    )


def is_enrolled() -> Column:
    """Check for a confirmed enrolment in either the sales or the admission pipeline."""
    return in_pipeline(V.EDUCATION, V.ADMISSION) & at_stage(V.COE_RECEIVED)


def is_visa_booked() -> Column:
    return in_pipeline(V.VISA) & at_stage(V.VISA_BOOKED)
