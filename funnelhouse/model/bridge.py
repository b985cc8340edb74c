"""Bridge table that maps the ad network's form leads to CRM contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from funnelhouse.operators.latest import first_per_key, latest_per_key
from funnelhouse.operators.skew import salted_join


def match_ad_leads(ad_leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Match each lead to a contact by email, then by phone. Unmatched leads get a null contact."""
    return match_leads_by_address(
        ad_leads, contacts.select("contact_id", "date_added", explode_addresses())
    )


def match_leads_by_address(
    ad_leads: DataFrame, contact_addresses: DataFrame
) -> DataFrame:
    """Match leads as in `match_ad_leads`, given one row per `address` and contact.

    Contacts are deduplicated to the latest one per address before the join, so a placeholder
    address shared by many leads and many contacts causes no fan-out.
    """
    addresses = contact_addresses.select("address", "contact_id", "date_added").dropna(
        subset="address"
    )
    latest_contacts = latest_per_key(addresses, ["address"], "date_added", "contact_id")
    lead_addresses = ad_leads.select("*", explode_addresses())
    matches = salted_join(
        lead_addresses, latest_contacts, "address", spread_by="lead_id", how="left"
    )

    best_matches = first_per_key(matches, ["lead_id"], "contact_id IS NULL", "attempt")
    return best_matches.withColumn(
        "attempt", expr("IF(contact_id IS NULL, NULL, attempt)")
    ).selectExpr(
        "lead_id",
        "contact_id",
        "get(array('email', 'phone'), attempt) AS match_method",
        "get(array(email, phone), attempt) AS matched_value",
        "ad_id",
        "campaign_id",
        "form_id",
        "lead_created",
        "date_added AS contact_created",
    )


def explode_addresses() -> Column:
    """Explode a row into `address` join keys, prioritized by `attempt`: 0 for email, 1 for phone."""
    addresses = expr(
        "array(lower(nullif(email, '')) || ':email', phone_key || ':phone')"
    )
    return posexplode(addresses).alias("attempt", "address")
