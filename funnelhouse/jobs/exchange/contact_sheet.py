"""Contact list export for the sales team."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelhouse.functions.columns import named
from funnelhouse.functions.dates import local_day
from funnelhouse.functions.identity import classify_phone_country
from funnelhouse.functions.text import non_empty
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.plans.per_contact import (
    DEAL_STATE_COLUMNS,
    join_contact_facts,
    get_last_created_deal,
    with_owner,
)
from funnelhouse.session import cut_lineage, run_concurrently
from funnelhouse.sources.exports import export, checksums_match

FORMATS = ("csv", "json")


def contact_sheet(wh: Warehouse) -> DataFrame:
    """Return each contact with its latest deal, owner, phone country and follow-up level."""
    contacts = with_owner(
        wh,
        join_contact_facts(
            wh.contacts,
            get_last_created_deal(wh.deals, *DEAL_STATE_COLUMNS, "owner_id"),
        ),
    )
    sheet = contacts.select(
        "contact_id",
        "contact_name",
        "email",
        local_day("date_added").alias("added_date"),
        *DEAL_STATE_COLUMNS,
        "owner",
        *named(phone_country=classify_phone_country("phone")),
        "follow_up_level",
    )
    # Convert empty strings to null, since CSV cannot distinguish between them.
    return sheet.withColumns(
        {name: non_empty(name) for name, dtype in sheet.dtypes if dtype == "string"}
    )


def write_contact_sheet(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the sheet to `out_dir` as CSV and JSON, verify the export checksums, and return it."""
    sheet = cut_lineage(contact_sheet(wh))
    exported_dfs = run_concurrently(
        wh.spark, lambda fmt: export(sheet, f"{out_dir}/{fmt}", fmt), FORMATS
    )
    if not checksums_match([sheet, *exported_dfs]):
        raise RuntimeError(
            f"The exports in {out_dir} do not read back as they were written"
        )
    return sheet
