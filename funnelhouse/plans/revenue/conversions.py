"""Enrolments (COE) and submitted visa applications (POC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import MELBOURNE, SYDNEY, region
from funnelhouse.functions.columns import (
    prevent_inlining,
    any_row_matches,
    case_when,
    named,
)
from funnelhouse.functions.dates import local_day, utc_day
from funnelhouse.functions.stages import (
    at_stage,
    has_known_stage,
    has_status,
    in_pipeline,
    is_enrolled,
)
from funnelhouse.functions.text import first_non_empty, fill_null
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.operators.periods import PeriodsLike, tag_periods
from funnelhouse.periods import Period
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    get_last_updated_deal,
    filter_known_contacts,
    aggregate_by_contact,
    drop_null_contacts,
)

NO_OWNER = "(unassigned)"

ENROLLING_STAGES = (V.COE_RECEIVED, V.INITIAL_RECEIVED)
APPLYING_STAGES = (V.APPLICATION_SUBMITTED, V.ACKNOWLEDGMENT_SENT)


def _conversion_type() -> Column:
    """Return 'COE' or 'POC' for a converted deal, otherwise null."""
    is_won = has_status("won") & has_known_stage()
    return case_when(
        [
            (
                in_pipeline(V.EDUCATION, V.ADMISSION)
                & (at_stage(*ENROLLING_STAGES) | is_won),
                "COE",
            ),
            (
                in_pipeline(V.VISA_SERVICE) & (at_stage(*APPLYING_STAGES) | is_won),
                "POC",
            ),
        ]
    )


def _conversion_day() -> Column:
    """Return the local conversion date. `updated_at` is only a fallback, as any edit changes it."""
    changed_at = coalesce(
        when(
            at_stage(*ENROLLING_STAGES, *APPLYING_STAGES), col("last_stage_change_at")
        ),
        when(has_status("won"), col("last_status_change_at")),
        "updated_at",
    )
    return local_day(changed_at)


def conversion_count(period: Period) -> Column:
    """Return an aggregate counting a contact's distinct deal conversion types in the period."""
    type_in_period = when(period.has_day(_conversion_day()), _conversion_type())
    return sum(
        any_row_matches(type_in_period == conv_type).cast("int")
        for conv_type in ("COE", "POC")
    )


def has_converted(period: Period) -> Column:
    """Return an aggregate that is true if any deal converted in the period."""
    return any_row_matches(
        _conversion_type().isNotNull() & period.has_day(_conversion_day())
    )


def conversions(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Return the latest conversion in each period per known contact and `conv_type`."""
    deals = (
        drop_null_contacts(wh.whole.deals)
        .withColumn("conv_type", _conversion_type())
        .filter("conv_type IS NOT NULL")
        .withColumn("changed_date", prevent_inlining(_conversion_day()))
    )
    tagged_deals = tag_periods(deals, "changed_date", periods)
    keys = ["contact_id", "tag", "conv_type"]
    return filter_known_contacts(
        wh, latest_per_key(tagged_deals, keys, "changed_date", "opportunity_id")
    )


def contact_conversions(wh: Warehouse, period: Period) -> DataFrame:
    """Return the period's conversions, one row per contact and conversion type."""
    return conversions(wh, period.alone()).select(
        "contact_id", "conv_type", "changed_date", "opportunity_id", *DEAL_STATE_COLUMNS
    )


def with_owner_office(wh: Warehouse, df: DataFrame, owner_column: str) -> DataFrame:
    """Add `owner_name` and `office`. Owners missing from the user catalog are marked unassigned."""
    staff = wh.catalog.users().selectExpr(
        f"user_id AS {owner_column}", "user_name AS owner_name", "true AS is_staff"
    )
    df = wh.catalog.with_consultant(df, owner_column)
    is_staff = col("is_staff")
    return df.join(wh.catalog.small(staff), owner_column, "left").withColumns(
        {
            owner_column: when(is_staff, col(owner_column)).otherwise(NO_OWNER),
            "owner_name": fill_null("owner_name", NO_OWNER),
            "office": when(is_staff, fill_null("office", V.HEAD_OFFICE)).otherwise(
                V.UNASSIGNED
            ),
        }
    )


def _get_credited_enrolments(wh: Warehouse, period: Period) -> DataFrame:
    """Return each contact's latest enrolment deal updated in the period, with owner and office."""
    deals = wh.whole.deals.filter(_is_enrolling() & period.has_utc("updated_at"))
    latest = get_last_updated_deal(
        deals, "owner_id", "pipeline_name", "stage_name", "updated_at"
    )
    return with_owner_office(wh, wh.in_region(latest), "owner_id")


def _is_enrolling() -> Column:
    is_education_enrolment = in_pipeline(V.EDUCATION) & at_stage(
        V.INITIAL_RECEIVED, V.COE_RECEIVED
    )
    is_admission_enrolment = in_pipeline(V.ADMISSION) & at_stage(
        V.COE_REQUESTED, V.COE_RECEIVED
    )
    return is_education_enrolment | is_admission_enrolment


def conversions_by_office(wh: Warehouse, period: Period) -> DataFrame:
    """Count enrolments per office and owner. Each contact counts once, so totals are additive."""
    enrolments = _get_credited_enrolments(wh, period)
    return enrolments.groupBy("office", "owner_id").agg(count("*").alias("conversions"))


def enrolment_detail(wh: Warehouse, period: Period) -> DataFrame:
    """Return contact-level detail for `conversions_by_office`, including unknown contacts."""
    return (
        _get_credited_enrolments(wh, period)
        .join(wh.contacts, "contact_id", "left")
        .select(
            "contact_id",
            "email",
            "owner_name",
            "office",
            "pipeline_name",
            "stage_name",
            *named(
                touch_source=first_non_empty("latest_source", "first_source"),
                moved_date=utc_day("updated_at"),
            ),
        )
    )


def enrolments_by_region(wh: Warehouse, period: Period) -> DataFrame:
    """Count contacts enrolled through a deal created in the period, by region.

    The region is the office of a consultant owning such a deal, falling back to the contact's city.
    """
    deals = wh.whole.deals.filter(is_enrolled() & period.has_utc("created_at"))
    contact_offices = aggregate_by_contact(
        wh.catalog.with_consultant(deals, "owner_id"), office=F.min("office")
    )
    city_region = region("city")
    resolved_region = coalesce(
        "office", when(city_region.isin(MELBOURNE.label, SYDNEY.label), city_region)
    )
    return (
        contact_offices.join(wh.contacts, "contact_id")
        .groupBy(fill_null(resolved_region, V.OTHERS).alias("region"))
        .agg(count("*").alias("enrolments"))
    )
