"""Persisted indexes that map an email address or phone number to its contacts and ad leads.

Each index is hash-partitioned by address, so a batch lookup scans only the partitions for its
addresses. When a record changes, only its added or removed index entries are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from funnelhouse.jobs.loading.increments import Increment, refresh_incrementally
from funnelhouse.model import tables
from funnelhouse.model.bridge import explode_addresses
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.sources.store import Store, Table

# An index uses the smallest count that gives at most PARTITION_BYTES of source data per partition.
# The counts are widely spaced because changing the count triggers a full rebuild.
PARTITION_COUNTS = (16, 128, 1_024, 8_192, 65_536)
PARTITION_BYTES = 256 << 20


@dataclass(frozen=True)
class AddressIndex:
    table: Table
    source: Table

    @classmethod
    def of_contacts(cls, store: Store) -> AddressIndex:
        return cls(
            store.table(tables.CONTACT_ADDRESSES), store.table(tables.CONTACTS).loaded()
        )

    @classmethod
    def of_ad_leads(cls, store: Store) -> AddressIndex:
        return cls(
            store.table(tables.LEAD_ADDRESSES), store.table(tables.AD_LEADS).loaded()
        )

    def refresh(self) -> None:
        """Bring the index up to date with its source."""
        min_partitions = self.source.size / PARTITION_BYTES
        num_partitions = next(
            (n for n in PARTITION_COUNTS if n >= min_partitions), PARTITION_COUNTS[-1]
        )

        def assign_partitions(entries: DataFrame) -> DataFrame:
            # Unlike repartition, rebalance splits partitions skewed by a common placeholder address.
            return entries.withColumn(
                "part", _address_partition_id(num_partitions)
            ).hint("rebalance", "part")

        def rebuild() -> DataFrame:
            return assign_partitions(
                self._entries(self.source.read()).withColumn("is_held", lit(True))
            )

        def update(increment: Increment) -> DataFrame:
            deltas = self._entries(increment.moves(), "sign")
            net_deltas = deltas.groupBy(deltas.drop("sign").columns).agg(
                F.sum("sign").alias("sign")
            )
            changed = latest_per_key(
                net_deltas.filter("sign != 0"), self.table.spec.key, "sign"
            )
            return assign_partitions(
                changed.withColumn("is_held", when(col("sign") > 0, True))
            )

        refresh_incrementally(
            self.table, [self.source], (num_partitions,), rebuild, update
        )

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the index entries matching any `address` in `lookup_keys`, which is read twice."""
        addresses = lookup_keys.select("address").dropna()
        num_partitions = self.table.loaded().mark[-1]
        partition_ids = [
            part
            for (part,) in addresses.select(_address_partition_id(num_partitions))
            .distinct()
            .collect()
        ]
        candidates = self.table.versions().filter(col("part").isin(partition_ids))
        return self.table.spec.current(candidates.join(addresses, "address", "semi"))

    def _entries(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        index_cols = [
            name for name in self.table.spec.schema.names if name in records.columns
        ]
        return (
            records.select(*index_cols, *extra_cols, explode_addresses())
            .drop("attempt")
            .dropna(subset="address")
        )


def _address_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("address"), lit(num_partitions)).cast("int")
