"""Specifications for stored tables: schema, key and partition layout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, rank, trunc
from pyspark.sql.types import DateType, StructType

from funnelhouse.functions.dates import utc_day
from funnelhouse.operators.observe import QualityRule
from funnelhouse.periods import DAY, Period

_PARTITION_TYPES = {"withdrawn": "boolean", "month": "date"}


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table's name, declared `columns` and upsert `key`.

    Rows that share a key are replaced together. If there is a `seq` column, the highest value wins
    regardless of arrival order; otherwise the latest batch wins. A key is deleted by writing a
    tombstone (withdrawal): a row whose `content` column is null.

    Each batch stores tombstones in a separate partition, and is partitioned by the month of
    `dated_by` and by the `partitioned_by` columns. Files are sorted by `sorted_by` to enable data
    skipping on that column. The quality `rules` are evaluated while a batch is written.
    """

    name: str
    key: tuple[str, ...]
    columns: str
    content: str | None = None
    dated_by: str | None = None
    partitioned_by: tuple[str, ...] = ()
    sorted_by: str | None = None
    rules: tuple[QualityRule, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def stored_columns(self) -> str:
        """The DDL schema of the declared columns plus the partition-only columns."""
        partition_columns = (
            f"{name} {_PARTITION_TYPES[name]}" for name in self.partitions()
        )
        return ", ".join([self.columns, "batch int", *partition_columns])

    @property
    def has_seq(self) -> bool:
        return "seq" in self.schema.names

    def is_newest(self, *extra_keys: str) -> Column:
        """Match rows of the latest version, grouping by the table key and any `extra_keys`."""
        version_columns = ["seq", "batch"] if self.has_seq else ["batch"]
        return (
            rank().over(
                Window.partitionBy(*self.key, *extra_keys).orderBy(
                    *map(desc, version_columns)
                )
            )
            == 1
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the declared columns of each key's latest version, including tombstones."""
        latest_df = versions_df.withColumn("_is_newest", self.is_newest()).filter(
            "_is_newest"
        )
        return latest_df.select(self.schema.names)

    def current(self, versions_df: DataFrame) -> DataFrame:
        return self.without_withdrawals(self.newest(versions_df))

    def without_withdrawals(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(self.content)) if self.content else df

    def partitions(self) -> dict[str, Column]:
        partition_columns = {"withdrawn": isnull(self.content)} if self.content else {}
        if self.dated_by:
            is_date_type = isinstance(self.schema[self.dated_by].dataType, DateType)
            day = col(self.dated_by) if is_date_type else utc_day(self.dated_by)
            partition_columns["month"] = trunc(day, "month")
        return partition_columns

    def in_partitions_for(self, period: Period | None) -> Column:
        """Build a partition pruning filter for current rows in the period's UTC or local days."""
        predicate = ~col("withdrawn") if self.content else lit(True)
        if period and self.dated_by:
            predicate &= col("month").between(
                (period.since - DAY).replace(day=1), period.until
            )
        return ~predicate.eqNullSafe(False)
