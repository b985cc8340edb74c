"""Upsert newly landed files into the stored tables in micro-batches.

There is no watermark, because a correction may arrive months late and must still replace the
stored row. State is kept in the tables instead. The highest landing sequence number takes
precedence, so replays, overlapping extracts and arrival order do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.jobs.loading.refresh import watched_rows
from funnelhouse.jobs.loading.scopes import NO_LOOKBACK, LookbackScope
from funnelhouse.model.tables import FeedTable
from funnelhouse.model.warehouse import StoredWarehouse
from funnelhouse.operators.totals import stack
from funnelhouse.session import run_concurrently
from funnelhouse.sources.store import Store


@dataclass(frozen=True)
class StreamingIngest:
    """Streams feeds into the tables in `specs`, calling `after_batch` to refresh derived tables.

    Contacts and the stage timeline look up names in the store's catalog, so load that first.
    """

    store: Store
    specs: Sequence[FeedTable]
    lookback: LookbackScope = NO_LOOKBACK
    after_batch: Sequence[Callable[[Store], None]] = ()

    @property
    def feeds(self) -> list[str]:
        return sorted({spec.feed for spec in self.specs})

    def start(
        self,
        streams: Mapping[str, DataFrame],
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Ingest one stream per feed, triggered every `interval` or with `availableNow` if unset.

        All feeds run as one query, so each derived table has a single writer. Restarting with
        the same `checkpoint_dir` resumes at the first unfinished micro-batch.
        """
        filtered_streams = {
            feed: self.lookback.select(feed, streams[feed]) for feed in self.feeds
        }
        union_df = stack(
            *(
                df.select(struct("*").alias(feed))
                for feed, df in filtered_streams.items()
            )
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = union_df.writeStream.foreachBatch(
            lambda batch_df, _: self._apply(batch_df)
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def _apply(self, batch_df: DataFrame) -> None:
        if len(self.specs) > 1:
            batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda spec: self._upsert(spec, batch_df),
                self.specs,
            )
        finally:
            batch_df.unpersist()
        for refresh_derived in self.after_batch:
            refresh_derived(self.store)

    def _upsert(self, spec: FeedTable, batch_df: DataFrame) -> None:
        raw_df = batch_df.filter(isnotnull(spec.feed)).select(f"{spec.feed}.*")
        table = self.store.table(spec)
        if not table.batches or not raw_df.isEmpty():
            updates_df, observers = watched_rows(
                spec, raw_df, lambda: StoredWarehouse(self.store).catalog
            )
            table.upsert(updates_df, table.mark, *observers)
