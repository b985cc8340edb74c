"""Warehouse storage as plain partitioned Parquet tables.

A load appends its rows as the partition `batch=<n>`, then commits that batch to the small
`log_loads` table. Only committed batches are read, so an interrupted load has no effect. A window
function selects the current rows for each key, and compaction writes these as one new full batch.
Nothing is overwritten.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    timestamp_micros,
)

from funnelhouse.operators.observe import QualityObserver
from funnelhouse.operators.totals import single_row_df
from funnelhouse.periods import Period
from funnelhouse.session import new_run_path
from funnelhouse.sources import files
from funnelhouse.sources.layout import TableSpec

log = logging.getLogger(__name__)

# An upsert first compacts a table with this many batches: a day of loads every ten minutes.
MAX_BATCHES = 144

# One row per `table_name` and `batch`. A full batch supersedes all earlier ones, and `mark` is the
# loader's high-water mark. For a compaction, `rewrites` is the last load that it covers.
LOAD_LOG = "log_loads"
_LOAD_COLUMNS = """is_full boolean, mark array<bigint>, rewrites int, findings array<struct<
    subject string, rule string, checked bigint, violations bigint, last_pulled bigint>>"""


class TableNotLoadedError(LookupError):
    """Raised when a required table has never been written."""


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Store:
        """Return the store in `folder`, or a new one in the session's shared directory if unset."""
        return cls(spark, folder or new_run_path(spark, "store"))

    def table(self, spec: TableSpec) -> Table:
        log_path = f"{self.folder}/{LOAD_LOG}/table_name={spec.name}"
        return Table(self.spark, f"{self.folder}/{spec.name}", log_path, spec)

    def findings(self) -> DataFrame:
        """Return data quality results for all loads, one row per `table_name`, `batch` and rule."""
        schema = f"{_LOAD_COLUMNS}, loaded_at timestamp, table_name string, batch int"
        log_df = self.spark.read.schema(schema).parquet(f"{self.folder}/{LOAD_LOG}")
        findings_df = log_df.select(
            "table_name", "batch", "loaded_at", inline("findings")
        )
        return findings_df.withColumn("last_pulled", timestamp_micros("last_pulled"))


@dataclass(frozen=True)
class Table:
    """A stored table. Each write must contain only one version of each key."""

    spark: SparkSession
    folder: str
    loads_folder: str
    spec: TableSpec

    @property
    def batches(self) -> list[int]:
        """The IDs of the last full batch and all later batches."""
        return [load.batch for load in self._loads()]

    @property
    def last_batch(self) -> int:
        return max(self.batches, default=0)

    @property
    def batch_of_load(self) -> dict[int, int]:
        """Batch IDs keyed by load ID. Compaction changes no rows, so it is not a new load."""
        return {load.rewrites or load.batch: load.batch for load in self._loads()}

    @property
    def mark(self) -> tuple[int, ...]:
        """The high-water mark recorded by the last load."""
        return next((tuple(load.mark) for load in self._loads()[-1:]), ())

    @property
    def size(self) -> int:
        return sum(files.size(self.spark, self._path(batch)) for batch in self.batches)

    def loaded(self) -> Table:
        """Return this table, raising if it was never written so it is not mistaken for empty."""
        if not self.batches:
            raise TableNotLoadedError(f"Nothing has been loaded into {self.folder}")
        return self

    def read(self, period: Period | None = None) -> DataFrame:
        """Return the current rows. With a `period`, partitions for other months may be pruned."""
        batches = self.batches
        in_period = self.spec.in_partitions_for(period)
        rows = self._scan(batches)
        if len(batches) < 2:
            pruned_df = rows.filter(in_period).select(self.spec.schema.names)
            return self.spec.without_withdrawals(pruned_df)

        is_incremental = col("batch") > batches[0]
        candidates_df = rows.filter(in_period | is_incremental)
        if self.spec.has_seq and self.spec.partitions():
            # Base rows in other partitions matter only if they supersede an out-of-order version.
            min_seq = rows.filter(is_incremental).agg(F.min("seq")).scalar()
            candidates_df = candidates_df.union(
                rows.filter(~in_period & ~is_incremental & (col("seq") > min_seq))
            )
        return self.spec.current(candidates_df)

    def versions(self, after: int = 0) -> DataFrame:
        """Return all row versions with their `batch`, optionally only those `after` a batch."""
        return self._scan([batch for batch in self.batches if batch > after])

    def versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all row versions for the given keys."""
        join_key = struct(*self.spec.key)
        return self.versions().join(
            keys_df.select(join_key.alias("_key")), join_key == col("_key"), "semi"
        )

    def last_write(self) -> DataFrame:
        """Return the rows of the last batch only, including tombstones."""
        return self._scan(self.batches[-1:]).select(self.spec.schema.names)

    def upsert(
        self, rows: DataFrame, mark: Sequence[int] = (), *sources: QualityObserver
    ) -> None:
        """Insert or fully replace the rows for the batch's keys, leaving other keys unchanged.

        Columns missing from the batch become null, and columns not in the schema are dropped.
        Data quality results from the upstream `sources` are logged along with the table's own.
        """
        if len(self.batches) >= MAX_BATCHES:
            self.compact()
        self._append(rows, sources, is_full=not self.batches, mark=mark)

    def replace(
        self, rows: DataFrame, mark: Sequence[int] = (), *sources: QualityObserver
    ) -> None:
        """Replace the table's contents with `rows`."""
        self._append(rows, sources, is_full=True, mark=mark)

    def compact(self) -> None:
        """Rewrite the table as a single batch so it can be read without a shuffle."""
        if len(self.batches) > 1:
            # Keep tombstones: an older version of their key may still arrive.
            latest_df = self.spec.newest(self.versions())
            self._append(
                latest_df,
                (),
                is_full=True,
                mark=self.mark,
                rewrites=max(self.batch_of_load),
            )

    def superseded_folders(self) -> list[str]:
        """List the partitions before the last full batch, which a retention job may delete."""
        base_batch = min(self.batches, default=0)
        return [
            f"{folder}/batch={batch}"
            for folder in (self.folder, self.loads_folder)
            for batch in self._partitions_in(folder)
            if batch < base_batch
        ]

    def _append(
        self, rows: DataFrame, sources: Sequence[QualityObserver], **metadata: object
    ) -> None:
        spec = self.spec
        batch = max(self._partitions_in(self.folder), default=0) + 1
        table_observer = QualityObserver(spec.name, rows.to(spec.schema), spec.rules)
        partition_cols = [*spec.partitions(), *spec.partitioned_by]
        output_df = table_observer.rows.withColumns(spec.partitions())
        if spec.sorted_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, spec.sorted_by)
        output_df.write.parquet(self._path(batch), partitionBy=partition_cols)

        findings = [
            finding
            for observer in (table_observer, *sources)
            for finding in observer.findings()
        ]
        self._note(
            batch, **metadata, findings=[finding._asdict() for finding in findings]
        )
        for rule, finding in zip(spec.rules, findings):
            if rule.warning and finding.violations:
                log.warning(
                    "%d %s; see %s", finding.violations, rule.warning, self.folder
                )

    def _note(self, batch: int, **metadata: object) -> None:
        entry = inline(array(from_json(lit(json.dumps(metadata)), _LOAD_COLUMNS)))
        entry_df = single_row_df(self.spark).select(
            entry, current_timestamp().alias("loaded_at")
        )
        entry_df.write.parquet(f"{self.loads_folder}/batch={batch}")

    def _loads(self) -> Sequence[Row]:
        if not files.exists(self.spark, self.loads_folder):
            return ()
        return _read_loads_since_full(
            self.spark, files.get_path_signature(self.spark, self.loads_folder)
        )

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_columns)
        if not batches:
            return reader.parquet()
        return reader.option("basePath", self.folder).parquet(*map(self._path, batches))

    def _partitions_in(self, folder: str) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_child_names(self.spark, folder)
        )
        return sorted(
            int(value) for column, _, value in name_parts if column == "batch"
        )

    def _path(self, batch: int) -> str:
        return f"{self.folder}/batch={batch}"


@lru_cache(maxsize=1_024)
def _read_loads_since_full(
    spark: SparkSession, signature: tuple[str, int, int]
) -> Sequence[Row]:
    """Read a table's load log from the last full batch on. Cached until its directory changes."""
    folder, _, _ = signature
    log_df = (
        spark.read.schema(f"{_LOAD_COLUMNS}, batch int")
        .parquet(folder)
        .drop("findings")
    )
    loads = sorted(log_df.coalesce(1).collect(), key=lambda load: load.batch)
    return loads[max((i for i, load in enumerate(loads) if load.is_full), default=0) :]
