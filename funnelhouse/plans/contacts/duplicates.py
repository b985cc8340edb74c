"""Duplicate detection for contacts and deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from funnelhouse.functions.columns import explode_distinct, named
from funnelhouse.functions.identity import normalize_email
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.ranking import number_rows
from funnelhouse.operators.skew import salted_join


def duplicate_opportunities(wh: Warehouse) -> DataFrame:
    """Number each known contact's deals in creation order and count deals sharing an email address.

    Contacts without an email address are never grouped, so their counts are null.
    """
    deals_df = wh.opportunities.select(
        "opportunity_id", "contact_id", "pipeline_id", "created_at"
    )
    emails_df = wh.contacts.select(
        "contact_id", normalize_email("email").alias("email")
    )
    numbered_df = number_rows(
        salted_join(deals_df, emails_df, "contact_id", spread_by="opportunity_id"),
        "contact_id",
        [asc_nulls_last("created_at"), asc("opportunity_id")],
        "opp_number",
    ).withColumn("pool", when(isnotnull("email"), struct("email", "pipeline_id")))

    group_counts_df = numbered_df.filter("pool IS NOT NULL").groupBy("pool").count()
    group_counts_df = group_counts_df.select(
        "pool",
        *named(
            email_opportunities=F.sum("count").over(Window.partitionBy("pool.email")),
            same_pipeline_opportunities="count",
        ),
    )
    return salted_join(
        numbered_df, group_counts_df, "pool", spread_by="opportunity_id", how="left"
    ).selectExpr(
        "opportunity_id",
        "contact_id",
        "int(opp_number) AS opp_number",
        "opp_number > 1 AS is_duplicate",
        "email",
        "email_opportunities",
        "same_pipeline_opportunities",
    )


def contact_identity_clusters(wh: Warehouse) -> DataFrame:
    """Cluster contacts that are transitively linked by shared email addresses or phone numbers.

    Contacts with the same key are linked to their minimum contact ID rather than pairwise, so the
    edge count stays linear even when a million contacts share a placeholder value.
    """
    match_keys = explode_distinct(
        concat(normalize_email("email"), lit(":email")),
        concat("phone_key", lit(":phone")),
    )
    contact_keys_df = wh.contacts.select(*named(node="contact_id", key=match_keys))
    shared_keys_df = (
        contact_keys_df.groupBy("key")
        .agg(*named(neighbour=F.min("node"), holders=count("*")))
        .filter("holders > 1")
    )
    edges_df = salted_join(
        contact_keys_df, shared_keys_df, "key", spread_by="node"
    ).select("node", "neighbour")
    clusters_df = connected_components(edges_df).withColumnRenamed("node", "contact_id")
    return wh.contact_ids.join(clusters_df, "contact_id", "left").selectExpr(
        "contact_id",
        "coalesce(component, contact_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
