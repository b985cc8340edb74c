"""Incrementally refresh a derived table from its source tables.

The target's watermark records the last load processed from each source. A refresh applies only
later batches, so it is safe to interrupt, rerun or skip. Compacting a source forces a rebuild only
if it merges loads that the target has not processed yet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelhouse.session import run_with_cleanup
from funnelhouse.sources.store import Table


@dataclass(frozen=True)
class Increment:
    """The batches written to `source` after the last processed batch, `seen`."""

    source: Table
    seen: int

    def rows(self) -> DataFrame:
        return self.source.versions(after=self.seen)

    def moves(self) -> DataFrame:
        """Return signed deltas: superseded rows (`sign` -1) and newly current rows (`sign` +1)."""
        spec = self.source.spec
        was_seen = col("was_seen")
        versions = self.source.versions_of(self.rows())
        was_current = was_seen & spec.is_newest("was_seen")
        signed = versions.withColumn("was_seen", col("batch") <= self.seen).withColumn(
            "sign", spec.is_newest().cast("int") - was_current.cast("int")
        )
        deltas = signed.filter("sign != 0").select(*spec.schema.names, "sign")
        return spec.without_withdrawals(deltas)


def refresh_incrementally(
    target: Table,
    sources: Sequence[Table],
    settings: tuple[int, ...],
    rebuild: Callable[[], DataFrame],
    update: Callable[..., DataFrame],
) -> bool:
    """Upsert the result of `update`, or overwrite with `rebuild()` if a source was rewritten.

    `update` receives one `Increment` per source. `settings` fingerprints the target's other
    dependencies; changing it also triggers a rebuild. Returns whether a refresh was needed.
    """
    batch_maps = [source.batch_of_load or {0: 0} for source in sources]
    new_watermark = (*map(max, batch_maps), *settings)
    stored_watermark = target.mark
    if stored_watermark == new_watermark:
        return False
    last_processed = [
        batches.get(load) for batches, load in zip(batch_maps, stored_watermark)
    ]
    if (
        last_processed
        and None not in last_processed
        and stored_watermark[len(sources) :] == settings
    ):
        increments = map(Increment, sources, last_processed)
        run_with_cleanup(
            lambda: update(*increments), lambda df: target.upsert(df, new_watermark)
        )
    else:
        target.replace(rebuild(), new_watermark)
    return True
