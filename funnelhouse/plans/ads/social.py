"""Reports on contacts acquired through social media and their deals. Dates are in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    ifnull,
    isnotnull,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from funnelhouse import vocabulary as V
from funnelhouse.functions.classes import region
from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import start_of_day, utc_day
from funnelhouse.functions.numbers import to_money, safe_divide
from funnelhouse.functions.stages import in_pipeline
from funnelhouse.functions.text import fill_empty, is_non_empty, is_one_of, trimmed
from funnelhouse.functions.tracking import extract_campaign, build_campaign_ad_label
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import (
    PeriodsLike,
    build_period_rows,
    get_bounding_period,
    tag_periods,
    tag_periods_and_overall,
)
from funnelhouse.operators.skew import salted_join
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.ads.delivery import LEAD_OBJECTIVES
from funnelhouse.plans.per_contact import aggregate_by_contact, drop_null_contacts


def _is_social() -> Column:
    return is_one_of("latest_source", V.PAID_SOCIAL, V.SOCIAL_MEDIA)


def _deal_campaign() -> Column:
    return trimmed(extract_campaign(fill_empty(trimmed("source"), V.NONE)))


def aligned_social_leads(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Count social leads using the ad network's definition and compare with its reported count.

    The network counts every form submission. In addition to new deals, this therefore counts
    existing deals whose contact submitted another form, and new contacts without a deal.
    """
    ads_df = tag_periods(
        wh.ad_days(get_bounding_period(periods)), "report_date", periods
    )
    totals_df = sum_by_key(
        ["tag"],
        build_period_rows(wh.spark, periods).select("tag"),
        _aggregate_social_activity(wh, periods).selectExpr(
            "tag",
            "new AS opps_in_range",
            "IF(forms > 0, old, 0) AS returning_opps",
            "added > 0 AND deals = 0 AS contacts_no_opp",
        ),
        ads_df.selectExpr("tag", "result_leads AS ad_leads"),
    )
    aligned_leads = expr("opps_in_range + returning_opps + contacts_no_opp")
    return totals_df.select(
        "tag",
        "opps_in_range",
        "returning_opps",
        "contacts_no_opp",
        *named(
            aligned_leads=aligned_leads,
            ad_leads="ad_leads",
            match_rate=safe_divide(aligned_leads, "ad_leads"),
        ),
    )


def _aggregate_social_activity(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Aggregate per social contact and period in which they were `added`, sent `forms` or had `new` deals.

    `deals` is the contact's all-time deal count, and `old` counts deals created before the period.
    Both use the contact's daily deal counts, which avoids joining deals to periods they fall outside.
    """
    added_date = utc_day("date_added")
    created_date = utc_day("created_at")
    in_period = isnotnull("tag")
    social_df = tag_periods_and_overall(
        wh.contacts.filter(_is_social()), added_date, periods
    )
    deals_df = tag_periods_and_overall(wh.whole.opportunities, created_date, periods)
    dated_deals_df = deals_df.withColumn("since", ifnull("since", created_date))
    forms_df = tag_periods(wh.whole.forms, utc_day("submitted_at"), periods)
    keys = ["contact_id", "tag", "since"]
    activity_df = sum_by_key(
        keys,
        social_df.select(*keys, *named(social=lit(True), added=in_period)),
        dated_deals_df.select(*keys, *named(deals=~in_period, new=in_period)),
        forms_df.selectExpr(*keys, "true AS forms"),
    )
    contact_window = Window.partitionBy("contact_id").orderBy(unix_date("since"))
    all_time_window = contact_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = contact_window.rangeBetween(Window.unboundedPreceding, -1)
    totals = {name: F.sum(name).over(all_time_window) for name in ("social", "deals")}
    totals["old"] = F.sum(when(isnotnull("since"), col("deals"))).over(preceding_window)
    return activity_df.withColumns(totals).filter(in_period & (col("social") > 0))


def cost_per_social_deal(wh: Warehouse, periods: PeriodsLike) -> DataFrame:
    """Return lead campaign spend per new education deal whose contact's first touch was paid social.

    This is the cost per lead based on CRM counts, used to cross-check the ad network's figure.
    """
    education_deals_df = wh.whole.deals.filter(in_pipeline(V.EDUCATION))
    new_deals_df = tag_periods(education_deals_df, utc_day("created_at"), periods)
    paid_contacts_df = wh.contacts.filter(
        is_one_of("first_source", V.PAID_SOCIAL, "paid_social")
    )
    deal_counts_df = sum_by_key(
        ["contact_id", "tag"],
        new_deals_df.selectExpr("contact_id", "tag", "true AS deals"),
    )
    ads_df = wh.ad_days(get_bounding_period(periods)).filter(
        col("objective").isin(*LEAD_OBJECTIVES)
    )
    totals_df = sum_by_key(
        ["tag"],
        build_period_rows(wh.spark, periods).select("tag"),
        tag_periods(ads_df, "report_date", periods).select("tag", "spend"),
        deal_counts_df.join(paid_contacts_df, "contact_id", "left_semi").select(
            "tag", "deals"
        ),
    )
    return totals_df.withColumns(
        {"spend": to_money("spend"), "cost_per_deal": safe_divide("spend", "deals")}
    )


def returning_leads(wh: Warehouse, period: Period) -> DataFrame:
    """Return old and new campaigns per email address with an earlier deal and a form in the period."""
    campaign = struct(
        "submitted_at", "submission_id", build_campaign_ad_label().alias("label")
    )
    forms_df = aggregate_by_contact(
        wh.whole.forms.filter(period.has_utc("submitted_at")),
        last_form_at=F.max("submitted_at"),
        last_campaign=F.max(when(isnotnull("campaign"), campaign)),
    )
    submitters_df = wh.contacts.filter(_is_social() & is_non_empty("email")).join(
        forms_df, "contact_id"
    )
    prior_campaigns_df = (
        drop_null_contacts(
            wh.whole.opportunities.filter(
                col("created_at") < start_of_day(period.since)
            )
        )
        .groupBy("contact_id", _deal_campaign().alias("old_source"))
        .agg(F.min("created_at").alias("first_deal_at"))
    )
    agg_exprs = named(
        old_opp_created=utc_day(F.min("first_deal_at")),
        # The set is bounded by the number of distinct campaigns, not the number of deals.
        old_sources=array_join(sort_array(collect_set("old_source")), " ; "),
        new_form_date=utc_day(F.max("last_form_at")),
        new_source=F.max("last_campaign")["label"],
    )
    return (
        submitters_df.join(prior_campaigns_df, "contact_id")
        .groupBy("email")
        .agg(*agg_exprs)
    )


def opportunity_mix(wh: Warehouse, period: Period) -> DataFrame:
    """Count the period's new deals for known contacts by each of seven dimensions."""
    deals_df = wh.whole.deals.filter(period.has_utc("created_at")).select(
        "opportunity_id",
        "contact_id",
        "status",
        *named(pipeline="pipeline_name", campaign=_deal_campaign()),
    )
    attribution_cols = ["first_source", "latest_source", "latest_medium"]
    contacts_df = wh.contacts.select(
        "contact_id",
        *attribution_cols,
        *named(region=region("city"), is_social=_is_social()),
    )
    unpivoted_df = salted_join(
        deals_df, contacts_df, "contact_id", spread_by="opportunity_id"
    ).unpivot(
        ["contact_id", "is_social"],
        [*attribution_cols, "region", "pipeline", "status", "campaign"],
        "dimension",
        "label",
    )
    counts = named(
        opportunities=count("*"),
        contacts=count_distinct("contact_id"),
        social_opportunities=count_if("is_social"),
    )
    return unpivoted_df.groupBy(
        "dimension", fill_empty("label", V.NONE).alias("label")
    ).agg(*counts)
