"""Normalise payment gateway charges and ledger entries, which arrive in cents and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from funnelhouse.functions.columns import ColumnLike, named
from funnelhouse.functions.dates import from_epoch_seconds, local_day
from funnelhouse.functions.numbers import from_minor_units
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.sources.pages import VERSION_ORDER, parse_page_records


def charges(landed_files: DataFrame) -> DataFrame:
    """Return all charges, settled or not, with the amount `net` of refunds."""
    return _get_latest_records(landed_files, "charges").select(
        "status",
        "paid",
        "description",
        "seq",
        *named(
            charge_id="id",
            contact_id="metadata.contactId",
            amount=_cents_to_units("amount"),
            net=_cents_to_units("amount", less="amount_refunded"),
            created_date=local_day(from_epoch_seconds("created")),
        ),
    )


def ledger(landed_files: DataFrame) -> DataFrame:
    """Return account balance transactions. Refunds are negative."""
    return _get_latest_records(landed_files, "balance").select(
        "type",
        "reporting_category",
        "currency",
        "description",
        "seq",
        *named(
            entry_id="id",
            source_id="source",
            gross=_cents_to_units("amount"),
            fee=_cents_to_units("fee"),
            net=_cents_to_units("net"),
            created_at=from_epoch_seconds("created"),
        ),
    )


def _get_latest_records(landed_files: DataFrame, feed: str) -> DataFrame:
    return latest_per_key(
        parse_page_records(landed_files, feed), ["id"], *VERSION_ORDER
    )


def _cents_to_units(cents: ColumnLike, less: ColumnLike | None = None) -> Column:
    """Convert `cents`, minus `less` if given, to currency units. Return null on overflow."""
    units = from_minor_units(cents, 2)
    return (units if less is None else units - from_minor_units(less, 2)).try_cast(
        "decimal(12,2)"
    )
