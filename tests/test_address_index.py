"""Tests for the contact and ad lead address indexes. All addresses are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from funnelhouse.jobs.loading import derived
from funnelhouse.jobs.loading.addresses import AddressIndex
from funnelhouse.jobs.loading.refresh import load
from funnelhouse.jobs.loading.scopes import CatchUpScope
from funnelhouse.model import tables
from funnelhouse.sources import feeds
from funnelhouse.sources.store import Table
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    physical_plan,
    sql_rows,
    collect_sorted_tuples,
)


def add_lead(landing, lead_id: str, **answers: str | None) -> None:
    fields = [
        {"name": name, "answers": [answer]}
        for name, answer in answers.items()
        if answer
    ]
    landing.record(feeds.AD_LEADS, id=lead_id, field_data=fields)


def get_bridge_table(landing, store) -> Table:
    load(landing.feeds(), store, [tables.CONTACTS, tables.AD_LEADS], CatchUpScope())
    derived.refresh_bridge(store)
    return store.table(tables.BRIDGE)


@pytest.mark.parametrize(
    "compacted",
    [
        (),
        (
            tables.CONTACTS,
            tables.AD_LEADS,
            tables.CONTACT_ADDRESSES,
            tables.LEAD_ADDRESSES,
        ),
    ],
)
def test_incremental_bridge_refresh_matches_full_recompute(landing, store, compacted):
    rng = random.Random(4)

    def random_addresses() -> dict[str, str | None]:
        email = rng.choice(
            [None, "none@example.com", f"P{rng.randrange(20)}@example.com"]
        )
        return {
            "email": email,
            "phone": rng.choice([None, f"0400 000 0{rng.randrange(30)}"]),
        }

    for batch_size in (80, 25, 10):
        for _ in range(batch_size):
            date_added = f"2026-07-0{rng.randrange(1, 9)}"
            landing.contact(f"c{rng.randrange(40)}", date_added, **random_addresses())
            add_lead(landing, f"l{rng.randrange(60)}", **random_addresses())
        table = get_bridge_table(landing, store)
        expected = sql_rows(landing.write(), "ad_lead_bridge")
        assert_same_rows(collect_dicts(table.read().select(*expected[0])), expected)
        for spec in compacted:
            store.table(spec).compact()
    assert table.batches == [1, 2, 3]


def test_batch_scans_only_partitions_for_its_addresses(
    landing, store, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    for n in range(100):
        landing.contact(f"c{n}")
    get_bridge_table(landing, store)

    plans, original_upsert = {}, Table.upsert

    def spy_upsert(table: Table, rows, *args) -> None:
        plans[table.spec] = physical_plan(rows)
        original_upsert(table, rows, *args)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    landing.contact("c1", city="moved house")
    landing.contact("c2", email="new@example.com")
    add_lead(landing, "l1", email="C7@example.com")
    assert collect_sorted_tuples(
        get_bridge_table(landing, store).read(), "lead_id", "contact_id"
    ) == [("l1", "c7")]

    (scan,) = re.findall(r"FileScan .*/store/.*", plans[tables.BRIDGE])
    assert re.search(
        r"index_contact_addresses.*PartitionFilters: [^]]*part#\d+ = \d+\)", scan
    )
    assert collect_sorted_tuples(
        AddressIndex.of_contacts(store).table.last_write(), "address", "is_held"
    ) == [("c2@example.com:email", None), ("new@example.com:email", True)]
