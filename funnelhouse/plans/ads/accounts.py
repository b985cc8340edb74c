"""Map campaign names to ad accounts and join leads to their campaigns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit

from funnelhouse.functions.columns import explode_distinct
from funnelhouse.functions.tracking import (
    CAMPAIGN_ESCAPES,
    campaign_key,
    extract_campaign,
    decoded,
)
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.latest import first_per_key
from funnelhouse.operators.skew import heavy_hitter_join, find_hot_keys
from funnelhouse.operators.totals import stack
from funnelhouse.sources import files


def get_delivered_campaigns(wh: Warehouse) -> DataFrame:
    """Return the campaign name and account of every daily or windowed delivery row, across regions."""
    delivery_dfs = (wh.whole.ad_daily, wh.whole.ad_windows)
    return stack(
        *(df.select("campaign_name", "account_id", "seq") for df in delivery_dfs)
    )


def campaign_accounts(wh: Warehouse) -> DataFrame:
    """Return the latest labelled account per campaign key, preferring delivery rows to listings."""
    delivered_df = get_delivered_campaigns(wh)
    listed_df = wh.whole.ad_campaigns
    candidates_df = stack(
        _with_campaign_key(delivered_df, "delivery"),
        _with_campaign_key(listed_df, "list"),
    )
    labelled_df = wh.catalog.with_account_label(candidates_df).filter(
        "account_label IS NOT NULL"
    )
    order_by = ("origin != 'delivery'", "seq DESC", "account_id")
    deduplicated_df = first_per_key(labelled_df, ["campaign_key"], *order_by)
    return deduplicated_df.select(
        "campaign_key", "origin", "account_id", "account_label"
    )


def join_campaigns(
    wh: Warehouse,
    leads_df: DataFrame,
    campaigns_df: DataFrame,
    join_key: str,
    key_func: Callable[[str], Column],
) -> DataFrame:
    """Left join leads to campaigns on `join_key`, which `key_func` derives from a campaign name.

    Lead rows are wide and skewed: most have no campaign or one of a few evergreen campaigns. If
    `campaigns_df` is too large to broadcast, only leads outside the hot keys are shuffled.
    """
    if files.fits_broadcast(campaigns_df):
        return leads_df.join(broadcast(campaigns_df), join_key, "left")
    hot_keys = find_hot_keys(
        _get_campaign_references(wh.whole).select(key_func("name").alias(join_key)),
        join_key,
    )
    return heavy_hitter_join(leads_df, campaigns_df, join_key, hot_keys)


def _get_campaign_references(wh: Warehouse) -> DataFrame:
    """Return every campaign `name` on a submission or contact that a lead could be attributed to."""
    form_campaigns = explode_distinct(
        "campaign", "url_campaign", decoded("url_campaign", CAMPAIGN_ESCAPES)
    )
    contact_campaigns = explode_distinct(
        "attribution_campaign", extract_campaign("stored_source")
    )
    return wh.submissions.select(form_campaigns.alias("name")).union(
        wh.contacts.select(contact_campaigns)
    )


def _with_campaign_key(campaigns_df: DataFrame, origin: str) -> DataFrame:
    key = campaign_key("campaign_name").alias("campaign_key")
    keyed_df = campaigns_df.select(
        key, lit(origin).alias("origin"), "account_id", "seq"
    )
    return keyed_df.filter("campaign_key != ''")
