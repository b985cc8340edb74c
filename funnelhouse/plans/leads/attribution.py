"""Single-source lead attribution and selection of the headline leads counted in scorecards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from funnelhouse import vocabulary as V
from funnelhouse.functions.columns import ColumnLike, null_as_false, named, map_values
from funnelhouse.functions.identity import has_email
from funnelhouse.functions.text import fill_null
from funnelhouse.functions.tracking import campaign_key
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.periods import PeriodsLike
from funnelhouse.operators.totals import sum_by_key
from funnelhouse.periods import Period
from funnelhouse.plans.ads.accounts import campaign_accounts, join_campaigns
from funnelhouse.plans.leads.ladders import by_complete_ladder, by_core_ladder
from funnelhouse.plans.leads.signals import NO_EXTRA_SIGNALS, ExtraSignals

# Scorecard labels for the main sources; any other source is shown as Others.
SOURCE_GROUPS = {
    V.PAID_SOCIAL: "Paid Leads",
    V.SOCIAL_MEDIA: "Social Media",
    V.REFERRAL: "Referrals",
    V.ORGANIC_SEARCH: "Organic Search",
    V.WALK_IN: "Walk-in",
    V.DIRECT: "Direct",
}


def get_attributed_leads(
    wh: Warehouse, periods: PeriodsLike, extras: ExtraSignals = NO_EXTRA_SIGNALS
) -> DataFrame:
    """Return cohorts with all signals and a `lead_source`, using the attribution mode of `wh`."""
    attribute_leads = by_complete_ladder if wh.complete_attribution else by_core_ladder
    return attribute_leads(wh, periods, extras)


def is_valid_lead(source: str = "lead_source") -> Column:
    """Check that the contact is not classified as no-activity or query-only."""
    return ~col(source).isin(V.NO_ACTIVITY, V.QUERIES)


def is_countable_lead(source: str = "lead_source") -> Column:
    """Check that the lead is valid, is created or revived (not just booked), and has an email."""
    return expr("is_created OR is_revived") & has_email("email") & is_valid_lead(source)


def is_paid_lead() -> Column:
    return col("lead_source") == V.PAID_SOCIAL


def source_group(
    source: ColumnLike = "lead_source", groups: Mapping[str, str] = SOURCE_GROUPS
) -> Column:
    return fill_null(map_values(source, groups), V.OTHERS)


def aggregate_leads(
    wh: Warehouse, leads: DataFrame, keys: Sequence[str], /, **metrics: ColumnLike
) -> DataFrame:
    """Return partial sums of `metrics` by `keys`, `is_headline`, `is_paid` and `account_label`.

    One evergreen campaign can account for most paid leads, so leads are pre-aggregated by campaign
    to avoid skew in the ad account join. Callers must re-aggregate the result for reporting.
    """
    dimensions = {
        "is_fresh": null_as_false(is_countable_lead()),
        **_ad_attribute_columns(),
    }
    lead_metrics = leads.select(*keys, *named(**dimensions, **metrics))
    totals_with_account = sum_by_key([*keys, *dimensions], lead_metrics).join(
        _get_account_lookup(wh), "campaign_key", "left"
    )
    is_headline = (col("is_fresh") & _is_attributable()).alias("is_headline")
    return totals_with_account.select(
        *keys, is_headline, "is_paid", "account_label", *metrics
    )


def aggregate_headline_leads(
    wh: Warehouse, leads: DataFrame, keys: Sequence[str], /, **metrics: ColumnLike
) -> DataFrame:
    """Return the `keys` and `metrics` from `aggregate_leads` for headline leads only."""
    return (
        aggregate_leads(wh, leads, keys, **metrics)
        .filter("is_headline")
        .select(*keys, *metrics)
    )


def lead_attribution(wh: Warehouse, period: Period) -> DataFrame:
    """Return each lead in the period with its attributed source."""
    return get_attributed_leads(wh, period.alone()).select(
        "contact_id", "lead_date", "lead_source"
    )


def headline_leads(wh: Warehouse, period: Period) -> DataFrame:
    """Return countable leads for scorecards, excluding paid leads with no matching ad account."""
    countable_leads = (
        get_attributed_leads(wh, period.alone())
        .filter(is_countable_lead())
        .withColumns(_ad_attribute_columns())
    )
    leads_with_account = join_campaigns(
        wh, countable_leads, _get_account_lookup(wh), "campaign_key", campaign_key
    )
    return leads_with_account.filter(_is_attributable()).select(
        "contact_id",
        "lead_date",
        "lead_source",
        source_group().alias("source_group"),
        "campaign_key",
        "account_label",
        "booked",
        "showed",
    )


def _ad_attribute_columns() -> dict[str, Column]:
    return {
        "is_paid": null_as_false(is_paid_lead()),
        "campaign_key": when(is_paid_lead(), campaign_key("campaign")),
    }


def _get_account_lookup(wh: Warehouse) -> DataFrame:
    return campaign_accounts(wh).select("campaign_key", "account_label")


def _is_attributable() -> Column:
    return ~col("is_paid") | isnotnull("account_label")
