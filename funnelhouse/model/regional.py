"""A region-filtered view of the warehouse that any report can run against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelhouse.functions.classes import REGIONS, region
from funnelhouse.model import tables
from funnelhouse.model.tables import FeedTable
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.skew import salted_join
from funnelhouse.periods import Period


class RegionalWarehouse(Warehouse):
    """A view of one region's contacts, their records, and the ad account named after the region.

    The catalog and web reports are not filtered by region. Campaigns are looked up in the
    `whole` warehouse, since a lead may have responded to an ad from another region's account.

    Contact-level reports also read facts from the unfiltered warehouse. They aggregate per contact
    and then filter once, by joining to this region's `contacts` or calling `in_region`. Only
    reports that count individual records use the row-level filtering in `table`.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        if name not in REGIONS:
            raise ValueError(
                f"Unknown region {name!r}; choose from {', '.join(REGIONS)}"
            )
        super().__init__(warehouse.spark)
        self._whole, self.name = warehouse, name
        self.complete_attribution = warehouse.complete_attribution

    @property
    def whole(self) -> Warehouse:
        return self._whole

    def in_region(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.contact_ids, "contact_id", "semi").select(rows.columns)

    def table(self, spec: FeedTable, period: Period | None = None) -> DataFrame:
        rows = self._whole.table(spec, period)
        if spec is tables.CONTACTS:
            return rows.filter(region("city") == self.name)
        if "contact_id" in rows.columns:
            return salted_join(
                rows, self.contact_ids, "contact_id", spread_by=spec.key[0]
            )
        if "account_id" in rows.columns:
            labelled_rows = self.catalog.with_account_label(rows)
            return labelled_rows.filter(col("account_label") == self.name).drop(
                "account_label"
            )
        return rows
