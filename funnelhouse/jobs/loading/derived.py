"""Maintain the derived tables: the stage timeline, the ad-lead bridge and the daily rollups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit, when

from funnelhouse.jobs.loading.addresses import AddressIndex
from funnelhouse.jobs.loading.increments import Increment, refresh_incrementally
from funnelhouse.model import bridge, rollup, tables
from funnelhouse.model.timeline import stage_timeline
from funnelhouse.model.warehouse import StoredWarehouse, Warehouse
from funnelhouse.operators.latest import first_per_key
from funnelhouse.operators.totals import stack
from funnelhouse.periods import Period
from funnelhouse.session import cut_lineage, run_concurrently
from funnelhouse.sources.store import Store, Table

log = logging.getLogger(__name__)


class BridgeCoverage(NamedTuple):
    matched: int
    total: int


def link_ad_leads(wh: Warehouse, store: Store) -> BridgeCoverage:
    """Upsert a bridge row for every ad lead in `wh`, unlinking leads that no longer match."""
    table = store.table(tables.BRIDGE)
    table.upsert(bridge.match_ad_leads(wh.ad_leads, wh.contacts))
    return _report_coverage(table)


def write_daily_kpis(wh: Warehouse, store: Store, period: Period) -> None:
    """Compute the daily KPIs for `period` from `wh` and upsert them with a refresh timestamp."""
    table = store.table(tables.DAILY_KPIS)
    table.upsert(_with_refresh_timestamp(wh.daily_kpis(period)))


def refresh_bridge(store: Store) -> None:
    """Rematch ad leads that changed or that share an address with a changed contact."""
    lead_index = AddressIndex.of_ad_leads(store)
    contact_index = AddressIndex.of_contacts(store)
    run_concurrently(store.spark, AddressIndex.refresh, [lead_index, contact_index])
    target = store.table(tables.BRIDGE)

    def rebuild() -> DataFrame:
        return bridge.match_leads_by_address(
            lead_index.source.read(), contact_index.table.read()
        )

    def update(lead_increment: Increment, contact_increment: Increment) -> DataFrame:
        entries = stack(
            lead_index.table.spec.newest(lead_increment.rows()),
            lead_index.look_up(contact_increment.rows()),
        )
        unique_leads = first_per_key(entries, ["lead_id"], "is_held IS NULL").drop(
            "address"
        )
        # A lead whose entries are all tombstones has no addresses left.
        active_address_cols = {
            name: when(col("is_held"), col(name)) for name in ("email", "phone_key")
        }
        # Materialise the leads so Spark knows their size and can broadcast them if small enough.
        stale_leads = cut_lineage(unique_leads.withColumns(active_address_cols))
        return bridge.match_leads_by_address(
            stale_leads,
            contact_index.look_up(stale_leads.select(bridge.explode_addresses())),
        )

    if refresh_incrementally(
        target, [lead_index.table, contact_index.table], (), rebuild, update
    ):
        _report_coverage(target)


def refresh_daily_kpis(store: Store, period: Period | None = None) -> None:
    """Incrementally refresh the daily KPI rollup. Without a `period`, it covers the full history."""
    specs = (
        tables.CONTACTS,
        tables.APPOINTMENTS,
        tables.OPPORTUNITIES,
        tables.AD_DAILY,
    )
    sources = [store.table(spec).loaded() for spec in (*specs, *tables.TRAFFIC_REPORTS)]
    target = store.table(tables.DAILY_KPIS)
    catalog = StoredWarehouse(store).catalog

    def build_contributions(
        weight: Column, source_dfs: Sequence[DataFrame]
    ) -> list[DataFrame]:
        contacts, appointments, opportunities, ad_daily, *web_reports = source_dfs
        deals = catalog.with_stage(opportunities)
        return rollup.build_kpi_contributions(
            weight, contacts, appointments, deals, ad_daily, stack(*web_reports)
        )

    def rebuild() -> DataFrame:
        snapshots = [source.read() for source in sources]
        return _with_refresh_timestamp(
            rollup.daily_kpis(period, *build_contributions(lit(1), snapshots))
        )

    def update(*increments: Increment) -> DataFrame:
        deltas = [increment.moves() for increment in increments]
        existing_kpis = target.read().drop("cpl", "refreshed_at")
        return _with_refresh_timestamp(
            rollup.daily_kpis(
                period, existing_kpis, *build_contributions(col("sign"), deltas)
            )
        )

    refresh_incrementally(
        target,
        sources,
        (catalog.stage_checksum(), *_period_to_ordinals(period)),
        rebuild,
        update,
    )


def refresh_daily_crm(store: Store, period: Period | None = None) -> None:
    """Incrementally refresh daily CRM metrics, subtracting replaced records from their old dates."""
    metric_builders = {
        tables.CONTACTS: rollup.contact_figures,
        tables.APPOINTMENTS: rollup.appointment_figures,
        tables.OPPORTUNITIES: rollup.opportunity_figures,
    }
    target = store.table(tables.DAILY_CRM)
    sources = [store.table(spec) for spec in metric_builders]

    def rebuild() -> DataFrame:
        return rollup.sum_by_day(
            period, *(metric_builders[s.spec](s.read(), lit(1)) for s in sources)
        )

    def update(*increments: Increment) -> DataFrame:
        deltas = (
            metric_builders[inc.source.spec](inc.moves(), col("sign"))
            for inc in increments
        )
        return rollup.sum_by_day(period, target.read(), *deltas)

    refresh_incrementally(target, sources, _period_to_ordinals(period), rebuild, update)


def refresh_timeline(store: Store) -> None:
    """Recompute the stage timeline for contacts affected by changed events or deals."""
    events, deals = (
        store.table(s).loaded() for s in (tables.STAGE_EVENTS, tables.OPPORTUNITIES)
    )
    catalog = StoredWarehouse(store).catalog

    def rebuild() -> DataFrame:
        return stage_timeline(events.read(), catalog.with_stage(deals.read()))

    def update(event_increment: Increment, deal_increment: Increment) -> DataFrame:
        stale_contacts = cut_lineage(
            _get_affected_contacts(
                event_increment.moves(), deal_increment.moves(), deals
            )
        )

        # Scan all stored versions, since any of them may link a record to a stale contact.
        is_stale = col("contact_id").isin(stale_contacts)
        deal_ids = deals.versions().filter(is_stale).select("opportunity_id")
        event_versions = events.versions().filter(events.spec.in_partitions_for(None))
        event_ids = event_versions.filter(
            is_stale | col("opportunity_id").isin(deal_ids)
        )
        affected_deals = catalog.with_stage(
            deals.spec.current(deals.versions_of(deal_ids))
        )
        timeline = stage_timeline(
            events.spec.current(events.versions_of(event_ids)), affected_deals
        )
        # A contact with no timeline rows left gets a null row, which tombstones its stored rows.
        return stale_contacts.join(timeline, "contact_id", "left")

    target = store.table(tables.TIMELINE)
    settings = (catalog.stage_checksum(),)
    refresh_incrementally(target, [events, deals], settings, rebuild, update)


def _get_affected_contacts(
    changed_events: DataFrame, changed_deals: DataFrame, deals: Table
) -> DataFrame:
    """Return the distinct contact IDs affected by the changed events and deals.

    An event also affects its deal's contact, because it can determine the deal's initial stage.
    """
    event_deals = deals.versions().join(changed_events, "opportunity_id", "left_semi")
    contact_ids = stack(
        *(
            df.select("contact_id")
            for df in (changed_events, changed_deals, event_deals)
        )
    )
    return contact_ids.dropna().distinct()


def _report_coverage(table: Table) -> BridgeCoverage:
    coverage = BridgeCoverage(
        *table.last_write().agg(count("contact_id"), count("*")).first()
    )
    log.info("Matched %d of %d ad leads to contacts", *coverage)
    return coverage


def _with_refresh_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("refreshed_at", current_timestamp())


def _period_to_ordinals(period: Period | None) -> tuple[int, int]:
    return (period.since.toordinal(), period.until.toordinal()) if period else (0, 0)
